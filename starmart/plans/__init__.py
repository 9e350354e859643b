"""Batch jobs that read and write storage: full refreshes by layer, and incremental loads."""
