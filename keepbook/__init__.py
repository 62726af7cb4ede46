"""Churn, revenue-at-risk and retention-offer analytics for subscription businesses, on Spark."""

__version__ = "0.1.0"
