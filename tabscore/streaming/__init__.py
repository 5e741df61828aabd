"""Structured Streaming jobs: event ingest, incremental activity features, running category
statistics and request scoring.  Each keeps its progress in a checkpoint folder, writes every
micro-batch idempotently, and can be stopped and restarted without losing or repeating rows."""
