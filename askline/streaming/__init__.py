"""Structured Streaming jobs that apply the batch rules to adverts and requests as they arrive."""
