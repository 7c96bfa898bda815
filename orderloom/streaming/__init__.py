"""Incremental jobs that ingest Parquet files from landing directories.

Each run processes the files added since the previous run, updates a target table, checkpoints
its progress and exits. Replaying a batch after a failure is idempotent.
"""
