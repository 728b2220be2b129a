"""Readers for the stored tables, the JSON Lines feed and published state documents."""
