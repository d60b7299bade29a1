"""Streaming jobs that run over a replay of the stored logs."""
