"""Asking-price analytics for property listings, on PySpark.

From a raw scrape of listings the library profiles the data, deduplicates reposts, cleans
and tiers the market, fits a fair-price model, scores every listing and values new
properties. ``askline.plans`` contains the end-to-end pipelines; ``askline.queries``
provides predefined queries that run on a directory of input tables.
"""

__version__ = "0.1.0"
