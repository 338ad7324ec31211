"""Structured Streaming versions of the maintenance and report jobs."""
