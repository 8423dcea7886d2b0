"""Structured Streaming forms of the incremental jobs.

Each stream reads a landed table as a file stream, does its per-batch work in
``foreachBatch`` and lands the batch under an epoch folder that a replay of
the same batch overwrites, so a restart from the checkpoint neither loses nor
repeats rows.  The checkpoint replaces the cursor and state files of a
scheduled run.
"""
