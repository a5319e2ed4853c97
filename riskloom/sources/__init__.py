"""Readers of landed inputs, the note catalog and dated snapshots."""
