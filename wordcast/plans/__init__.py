"""End-to-end jobs. Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
persist results also take an ``out_dir``."""
