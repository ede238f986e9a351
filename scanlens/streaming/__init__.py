"""Structured Streaming versions of ingest, host profiling and the sweep heartbeat.

All three keep their progress in a checkpoint folder and write through
``foreachBatch`` sinks that are idempotent per batch id: a batch replayed after
a failure rewrites exactly what its first attempt wrote, so a restart neither
loses nor repeats rows.
"""
