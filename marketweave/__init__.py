"""Batch and streaming analytics of a marketplace's users, sellers and products, on Spark."""

__version__ = "0.1.0"
