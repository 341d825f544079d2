"""Incremental jobs that update tables instead of rebuilding them. Each is safe to interrupt and rerun."""
