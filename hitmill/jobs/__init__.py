"""Batch jobs that write their results to the given paths and are safe to rerun if interrupted."""
