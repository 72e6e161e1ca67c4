"""Whole jobs: loads over the warehouse and one entry point per query."""
