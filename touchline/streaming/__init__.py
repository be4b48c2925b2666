"""Structured Streaming jobs over files landing in a folder, restartable from their checkpoints."""
