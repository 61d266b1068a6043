"""Win-probability model: leak-free features and Spark ML training,
tuning, scoring and model storage."""
