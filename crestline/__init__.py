"""Batch and streaming trend detection for clickstreams and access logs."""
