"""Structured Streaming jobs: counter ingestion, incremental deltas and drive windows,
and record deduplication across overlapping captures."""
