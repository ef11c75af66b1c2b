"""Structured Streaming jobs that incrementally update warehouse tables as new files arrive.

Rows may arrive days late and must still be counted, so a watermark could never safely close a window or evict a key.
To avoid unbounded growth of Spark's state store, each job keeps its state in partitioned warehouse tables,
and each micro-batch reads and rewrites only the affected partitions.
"""
