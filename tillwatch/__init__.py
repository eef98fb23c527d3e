"""Fraud analytics for payment data on Apache Spark.

The pipeline loads and validates CSV exports, converts payment amounts to USD, builds one feature
row per user, trains gradient-boosted trees, and maps each user's fraud probability to the
lowest-cost action.
"""

__version__ = "0.1.0"
