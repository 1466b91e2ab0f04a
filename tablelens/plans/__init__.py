"""End-to-end jobs over a directory of Parquet tables.

Every job is a function of ``(spark, data_dir)`` that returns its result as a DataFrame. Jobs that
write tables also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

# For jobs that run in two loads, rows before this date belong to the first load.
DEFAULT_CUTOFF = "2025-03-15"
