"""Batch valuation of subject properties ("subjects") from their described attributes."""
