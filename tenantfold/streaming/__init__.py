"""Structured Streaming versions of the ingest and cleansing jobs.

Every stream keeps its progress in a checkpoint folder and writes to a sink
whose commits are idempotent, so a stopped and restarted stream neither loses
nor repeats rows.
"""
