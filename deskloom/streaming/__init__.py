"""Structured Streaming jobs that keep tables up to date as data arrives.

No job sets a watermark: exports and saved results can arrive weeks late and must not be dropped.
"""
