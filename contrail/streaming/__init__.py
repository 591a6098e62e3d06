"""Structured Streaming forms of the incremental jobs.

Every stream keeps a checkpoint, so a stopped query resumes where it
committed. Sinks are written per micro-batch into ``batch_id=<n>`` folders
with overwrite, so a batch replayed after a failure replaces its own output
instead of adding to it. Latest-state streams keep one aggregation buffer per
key in the state store (update mode) and emit changed keys only; the current
table is the newest emitted row per key.
"""
