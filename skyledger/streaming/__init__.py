"""Structured Streaming jobs that update tables incrementally.

The feed delivers duplicates and rows that are days late. No data may be lost, so by default no job
drops rows using a watermark. Small state is kept in Spark's state store. State that would grow as
large as the feed is kept in keyed tables, where each micro-batch reads only the affected partitions.
All writes are idempotent, so retrying a micro-batch after a failure creates no duplicates.

Each job exposes a ``writer``, to which the caller adds a checkpoint location and a trigger.
"""
