"""Named queries: functions taking (spark, data_dir) that run the library on a directory of tables.

Queries that can be expressed in SQL have an accompanying `<QUERY>_SQL` constant with a simple
reference implementation in DuckDB's dialect. The tests compare each query against its reference.
"""
