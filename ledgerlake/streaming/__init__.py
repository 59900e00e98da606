"""Structured Streaming jobs: landed tables read as streams, with checkpoints
so that a restart neither loses nor repeats rows."""
