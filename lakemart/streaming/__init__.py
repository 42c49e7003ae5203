"""Structured Streaming jobs that keep tables current as files land.

Rows arrive months late and must still count, so no job sets a watermark. Each ends with the same
result whatever the batch boundaries, the order of the batches, and the restarts in between.
"""
