"""Structured Streaming jobs for the medallion layers and fraud monitors.

Payments can arrive days late and must still be counted, so no job sets an event-time watermark or drops late rows.
Small keyed state is kept in Spark's state store. State that grows with payment volume is kept in tables partitioned
by date, and each micro-batch reads only the partitions it needs.
"""
