"""Spark-native loading, adjustment and checking of market price bars."""

__version__ = "0.1.0"
