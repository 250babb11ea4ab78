"""Named jobs. Each takes ``(spark, base_dir, **options)`` and returns a DataFrame.

``base_dir`` is a folder holding the raw input tables as ``<name>.parquet``.
"""
