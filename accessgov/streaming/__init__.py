"""Structured Streaming jobs that consume the change feeds.

An audit must not drop late records and lateness is unbounded, so no job uses a watermark. Even so, the cost of a
micro-batch does not grow with history. Jobs that need one winning record per key keep it in Spark's state store.
Jobs that need event history partition it by day and read only the partitions that the batch can affect.
"""
