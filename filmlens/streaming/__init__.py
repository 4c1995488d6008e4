"""Incremental jobs on Structured Streaming.

Sources are file streams over landing folders; every job keeps its progress
in a checkpoint under the shared folder, so a stop and restart resumes after
the last committed batch without losing or repeating input rows.
"""
