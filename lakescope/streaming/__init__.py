"""Structured Streaming jobs that keep stored tables up to date.

Each job takes a streaming DataFrame and a location, and returns a writer; the caller sets a trigger and calls `start()`.
No job sets a watermark, because late-arriving rows must be processed regardless of their delay.
"""
