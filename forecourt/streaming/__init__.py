"""Streaming jobs that process all available change files, stop, and resume from a checkpoint.

Files can arrive late, out of order and more than once, and old sales can be corrected at any time.
These jobs therefore use no watermarks and produce the same tables for any input order or batching.
"""
