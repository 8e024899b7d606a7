"""Named queries over a data directory that stores each input table as ``<table>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job or a stream
write to a scratch directory; call the job directly to choose the output path.
"""
