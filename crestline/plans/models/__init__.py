"""Models trained on item views: forecasts, recommendations and daily activity patterns."""
