"""Data quality checks for malformed, missing, stale or inconsistent data in feeds and stores."""
