"""DataFrame-to-DataFrame analytics over CI tables."""
