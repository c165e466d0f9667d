"""Structured Streaming jobs that incrementally update tables as requests arrive.

Each job stores its checkpoint and output table in one directory. When restarted with that directory, it resumes from
the checkpoint without losing or duplicating input.
"""
