"""Structured Streaming jobs: live recent-packages view, registry upserts
and request scoring. Each runs from a checkpoint folder and survives a
stop and restart without losing or double-counting input."""
