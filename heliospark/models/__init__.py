"""Models for forecasting generation from the weather and for grouping sites."""
