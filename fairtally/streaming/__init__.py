"""Structured Streaming jobs, the per-run micro-batch engine and replay-safe state tables."""
