"""End-to-end jobs. Every public job is a function of ``(spark, root)``, where ``root`` is a folder
holding the feed and lookup tables as ``<name>.parquet``, and returns a DataFrame."""
