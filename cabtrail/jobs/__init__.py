"""Batch jobs that read and write stored data: full runs, incremental loads and restatements."""
