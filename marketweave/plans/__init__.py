"""Utilities for inspecting Spark query plans."""
