"""Structured Streaming jobs.

Rows may arrive arbitrarily late and event time advances independently per site, so a global
watermark would drop data. The jobs keep their state in tables partitioned by day, and each
micro-batch reads only the affected partitions. Every write is idempotent, which turns Spark's
at-least-once batches into exactly-once results.
"""
