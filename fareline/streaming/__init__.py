"""Structured Streaming jobs that ingest monthly files as they arrive in a directory.

Each job keeps its tables and checkpoint under one output directory. When restarted with the same
directory, it resumes from the checkpoint without losing or duplicating rows.
"""
