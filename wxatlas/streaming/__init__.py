"""Structured Streaming versions of the feed-maintenance jobs.

Sources are file streams over a landing folder of parquet files (new files are new
arrivals).  Each job keeps its progress and any aggregation state in a checkpoint
folder, so a restarted job resumes after the last committed micro-batch.
"""
