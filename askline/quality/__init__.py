"""Read-only profiling of a scrape: column profiles, duplicate keys and data quality metrics."""
