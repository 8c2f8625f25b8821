"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because rows can arrive weeks late and must still be processed. Results
depend only on event time, not on arrival order, micro-batch boundaries or restarts.
"""
