"""Structured Streaming jobs.

Each job has a ``start_*`` function that accepts any stream, and a ``(spark, data_dir)`` entry point
that replays a table through it. No job sets a watermark: transactions are processed by event time
no matter how late they arrive.
"""
