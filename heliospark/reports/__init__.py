"""Reports on production and weather."""
