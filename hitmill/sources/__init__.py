"""Data sources and sinks: log files, tables, databases and scratch storage."""
