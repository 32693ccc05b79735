"""Delivery analytics for an online marketplace, on Apache Spark.

Measures the impact of late deliveries on review scores, and predicts whether an order will be
late before it ships.
"""

__version__ = "0.1.0"
