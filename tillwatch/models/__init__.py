"""Statistical models for detecting issues that rule-based checks miss."""
