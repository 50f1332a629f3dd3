"""Structured Streaming jobs.

Each ``start_*`` function takes streaming DataFrames from any source and returns its active queries.
When restarted with the same ``output``, it resumes from its checkpoints with exactly-once results.
The matching ``stream_*`` query backfills the job from a stored table and returns its result.
"""
