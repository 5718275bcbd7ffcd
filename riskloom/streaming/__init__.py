"""Structured Streaming jobs that keep tables current as rows, events and uploads arrive."""
