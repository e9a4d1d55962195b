"""Structured Streaming jobs that process source files and record shards as they arrive.

Each job's folder contains its ``checkpoint`` and output ``table``. When restarted with the same
folder, a job resumes from its checkpoint without losing or duplicating rows.
"""
