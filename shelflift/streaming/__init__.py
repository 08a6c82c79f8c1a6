"""Structured Streaming jobs that update tables incrementally as source files arrive.

Data can arrive months late, so the jobs use no watermarks and never drop late rows. Results are independent of
micro-batch boundaries, arrival order and restarts.
"""
