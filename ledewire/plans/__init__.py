"""Built-in jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables listed in :data:`ledewire.schemas.TABLE_SCHEMAS`. Jobs that
write or stream data use a new directory under ``spark.checkpoint.dir``. Streaming jobs are
backfilled from the stored table and return their output on completion.

Jobs that can be expressed in SQL have a DuckDB reference query named ``<JOB>_SQL`` in the same
module. The query is written for clarity rather than scale, and tests compare the job against it.
"""
