"""Forecourt: Spark pipelines that turn a car shop's operational tables and CDC streams into sales reports."""

__version__ = "0.1.0"
