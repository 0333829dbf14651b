"""Streaming forms of the jobs: file and queue sources, sinks that also work
for batch DataFrames, and stateful per-key processors.

Every streaming job keeps its progress in a checkpoint folder below the
session's ``spark.checkpoint.dir`` (or a folder passed in), so a stopped job
restarted on the same folders resumes where it stopped.
"""
