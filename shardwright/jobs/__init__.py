"""Built-in jobs that run on a folder of Parquet tables, as described in `tables`.

Each job is a function that takes `(spark, data_dir)` and returns a DataFrame. Any files it writes go
to a new folder under `spark.checkpoint.dir`. Each job module has a matching `_sql` module with
independent DuckDB reference queries for the tests. Run a job with `python -m shardwright.jobs`.
"""
