"""Structured Streaming jobs.

The streaming query functions accept any streaming DataFrame and leave the trigger to the caller.
The ``stream_*`` jobs replay a stored table through them, as in a backfill, and return the result.
"""
