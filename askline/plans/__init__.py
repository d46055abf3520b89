"""End-to-end jobs that read input tables and publish their results to an output directory."""
