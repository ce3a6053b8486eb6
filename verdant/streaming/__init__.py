"""Structured Streaming jobs: ingestion with deduplication and quarantine,
running counters, live positions, notification routing and deadline timers.

Every job keeps its progress in a checkpoint below the shared work folder, so
a stopped or failed run resumes where it left off without losing or
repeating rows.  Sinks are either Spark's file sink (exactly-once through its
own commit log) or ``foreachBatch`` writers that put each micro-batch in a
directory named by its batch id and overwrite it on replay, which makes a
replayed batch idempotent.
"""
