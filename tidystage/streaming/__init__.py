"""Structured Streaming jobs that keep tables current as deliveries land.

Deliveries land as Parquet files in a folder and are read oldest first. Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it left off, and writes each
micro-batch idempotently (a batch that runs again rewrites the same output), so a replay never
double counts.
"""
