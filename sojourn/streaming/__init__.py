"""Structured Streaming jobs that incrementally update tables as data arrives.

Each job returns its started query. Progress is checkpointed and all writes are idempotent, so a job can
be stopped and restarted at any time without data loss or duplicates.
"""
