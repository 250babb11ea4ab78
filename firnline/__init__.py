"""firnline: content-based slope recommendation and document retrieval on Spark.

The library turns raw ski-area inputs (a flat slope export, a JSON slope
catalogue, JSON track uploads and a flat visit log) into typed tables, builds
per-slope feature vectors, clusters and projects them, and recommends slopes
for every user in one batch job. A second part chunks a document feed, scores
chunks against questions and assembles retrieval-augmented chat prompts.

Every job is a DataFrame plan: ``sources`` reads and cleans inputs,
``functions`` holds column expressions, ``operators`` holds reusable
DataFrame-to-DataFrame building blocks, ``plans`` wires them into named
queries taking ``(spark, base_dir)``, and ``streaming`` holds the incremental
ingestion jobs.
"""

__version__ = "0.1.0"
