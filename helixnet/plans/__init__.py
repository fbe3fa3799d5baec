"""Whole jobs and named queries, each a function of (spark, tables folder)."""
