"""Structured Streaming jobs that update tables incrementally as files arrive.

Each ``start_*`` function takes raw streams and returns the running query. By default the query processes
all available data and stops; with a trigger interval in ``every`` (such as ``"1 minute"``) it keeps running.
When restarted on the same paths, it resumes from its checkpoint without data loss or duplicates.

No job uses a watermark. Events can arrive years after their event time, and a watermark would drop
them depending on where micro-batch boundaries fall.
"""
