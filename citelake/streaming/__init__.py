"""Structured Streaming jobs that update tables incrementally as files arrive.

A job is a function that takes streams and returns a writer for the caller to trigger and start.
Data can arrive days late and must still be processed, so no job uses a watermark.

The ``stream_*`` functions run a job on all available data and return its output table. With
``live``, the input tables are read as growing landing directories. Otherwise, they are replayed.
"""
