"""Structured Streaming: job execution, window finalization and updates for late data."""
