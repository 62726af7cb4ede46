"""The churn model, its explanations and related models."""
