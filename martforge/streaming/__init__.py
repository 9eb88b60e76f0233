"""Structured Streaming jobs: feeds landing as files are merged, registered
and aggregated micro-batch by micro-batch, restartable from a checkpoint."""
