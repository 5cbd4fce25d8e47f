"""Readers and writers for raw lines, typed tables and job-maintained tables."""
