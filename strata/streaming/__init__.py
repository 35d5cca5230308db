"""Incremental loads with Structured Streaming.

Both jobs keep their progress in a checkpoint folder and write through the
file sink's commit log, so a stopped or failed run resumes where it left off
and every input row lands exactly once.
"""
