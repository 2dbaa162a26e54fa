"""Incremental ingestion with Structured Streaming: newly landed files are
merged into lake tables micro-batch by micro-batch, restartably."""
