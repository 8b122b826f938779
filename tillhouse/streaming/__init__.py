"""Structured Streaming jobs that maintain tables incrementally.

No job sets a watermark, so late data is never dropped and deduplication always keeps the lowest
``source_row`` per key. Results are independent of batch boundaries, arrival order and restarts.
"""
