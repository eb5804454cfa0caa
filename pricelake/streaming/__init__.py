"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark: corrections arrive up to 18 months late, and none may be dropped.
"""
