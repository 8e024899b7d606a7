"""Batch jobs that read from input paths and write to an output folder.

Jobs quarantine invalid input under ``<output>/quarantine``, or fail on it if ``strict`` is set.
Unless a job is resumable, it fails if the output folder already exists.
"""
