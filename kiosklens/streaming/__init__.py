"""Structured Streaming jobs that update tables incrementally as feed data arrives.

Rows arrive up to two weeks late and none may be dropped, so no job uses a watermark.
Results are independent of batch size and arrival order, and jobs can be stopped at any point.
"""
