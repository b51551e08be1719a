"""Structured Streaming jobs that keep reports and admissions current as feeds arrive."""
