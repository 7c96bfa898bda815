"""Batch jobs that write data: exports, loads, table maintenance and provider fetches."""
