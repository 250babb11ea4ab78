"""Readers and cleaners of the raw inputs."""
