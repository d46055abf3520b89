"""Repost deduplication: detect duplicate adverts for the same property and select the canonical record."""
