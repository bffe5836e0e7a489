"""File-based batch jobs: backfills, corrections and savepoint maintenance."""
