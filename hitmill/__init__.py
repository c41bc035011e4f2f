"""Staging, profiling and analysis of web access logs on Apache Spark.

Start with `jobs.report.run_access_log_job`, which builds the traffic report from raw log files.
`jobs` and `streaming` write tables. `operators` and `models` provide DataFrame transformations
built on the column expressions in `functions`. `sources` handles I/O, and `plans` combines all
of these into queries over a directory of tables.
"""
