"""Structured Streaming versions of the batch jobs.

Rows can arrive months late, so no stream sets a watermark. Each stream checkpoints inside its
output directory, so restarting with the same directory resumes without data loss or duplicates.
"""
