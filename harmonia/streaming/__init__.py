"""Incremental jobs over landing folders, built on Structured Streaming's file sources.

Each job runs with ``trigger(availableNow=True)``: it takes every file not yet
recorded in its checkpoint, processes it, and stops. Progress lives in the
checkpoint, so a rerun (or a restart after a crash) neither repeats nor skips
a file. Jobs that need more than a row-wise transform use ``foreachBatch``
and write each micro-batch's output to its own ``batch_id=<n>`` folder,
replacing that folder when a batch is replayed, which keeps the sinks
idempotent.
"""
