"""Structured Streaming jobs over landing folders of Parquet files.

Each job keeps its progress in a checkpoint folder, so a stopped query restarted with
the same folders resumes where it stopped: every input file is processed once and every
output is written once. Batch outputs go to exactly-once batch sinks: a batch that is re-run after a failure
writes a new attempt, and readers keep one committed attempt per batch; no output file is
ever replaced or removed.
"""
