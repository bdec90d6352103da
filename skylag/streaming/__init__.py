"""Structured Streaming jobs: the live flight-status feed and CSV files that
land over time.  Each micro-batch is handled by ``foreachBatch`` with writes
that are idempotent per batch, and progress is kept in a checkpoint, so a
stopped query resumes without loss or duplicates."""
