"""Iterative algorithms over the graph of users, sellers and products."""
