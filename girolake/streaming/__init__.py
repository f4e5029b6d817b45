"""Structured Streaming jobs that keep a table up to date as files arrive.

The jobs use no watermarks, because refunds and corrections can arrive months late and must still
be processed. The final result is therefore independent of file order and micro-batch boundaries.
"""
