"""Structured Streaming jobs that keep reports current as rides arrive."""
