"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

The directory holds ``raw_listings``, ``listing_rescrapes``, ``scrape_files``,
``valuation_subjects``, ``dashboard_filters`` and ``decision_log`` as Parquet. A query that
also publishes tables writes them to a new directory under ``spark.checkpoint.dir``; call the
jobs in ``askline.plans`` and ``askline.streaming`` directly to set the output path.

Unless stated otherwise, "the market" means all adverts that pass the cleaning
rules, including reposts, and fair prices come from the median baseline.
"""
