"""Structured Streaming versions of the ingest, extraction, subset and summary jobs.

Every job reads arriving Parquet files with ``readStream`` and keeps its progress in a
checkpoint folder on shared storage, so a restarted job resumes where it stopped: appends go
through the file sink, which commits each micro-batch exactly once, and aggregates keep
their state in the checkpoint and rewrite their small result table per batch.
"""
