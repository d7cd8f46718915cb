"""Continuous jobs on Structured Streaming.

Each job reads landed files as they arrive, keeps its progress and state in a
checkpoint, and writes sinks that a restart cannot duplicate: file sinks are
exactly-once through the checkpoint, and ``foreachBatch`` sinks replace their
own output for a batch id when that batch is replayed.
"""
