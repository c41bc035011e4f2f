"""Structured Streaming jobs that incrementally update an output table.

Each job returns a `DataStreamWriter`. Set a trigger and start it, or pass it to
`run_available_now`. Read the output table with `totals.read_current`.

Log lines can arrive days late and must still be counted, so no watermark could bound Spark's state
store. Where state grows over time, it is therefore kept in the output table: each batch writes
its changes, and historical data stays in storage.
"""
