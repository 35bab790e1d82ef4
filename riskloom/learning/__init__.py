"""Training, validating and tuning boosted trees."""
