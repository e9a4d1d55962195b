"""Readers and writers: landing tables, source files, downloaded volumes and record shards."""
