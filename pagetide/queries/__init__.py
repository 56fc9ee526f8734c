"""Entry points that run each analysis and job against a directory of the standard tables.

A query is a function of `(spark, data_dir)` that returns a DataFrame. The directory must contain
the tables that the query reads, stored as `<name>.parquet`:

``log_files``         file_id, file_name, arrived_at: one row per delivered log file
``log_lines``         line_id, file_id, line: the raw lines of those files
``delimited_lines``   line: a space-delimited export
``page_views``        records with no constraints enforced, so nulls and duplicates can occur
``hourly_views``      records with log_hour and arrived_at: the hourly feed
``view_corrections``  updates and deletes for that feed, keyed by page and hour

Queries that write data use a new directory under `spark.checkpoint.dir`.

Where plain SQL can express a query, a reference statement in DuckDB's dialect is defined next to it
as `<NAME>_SQL`. It favors clarity over speed, and the tests assert that both give the same result.
"""
