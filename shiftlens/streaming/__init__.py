"""Structured Streaming jobs that keep results current as data arrives.

Every stream reads a folder of arriving Parquet files, keeps its progress in
a checkpoint folder (so a stopped job resumes where it left off), and
publishes with ``foreachBatch`` writes that are idempotent per batch id, so
a batch replayed after a failure leaves the same output.
"""
