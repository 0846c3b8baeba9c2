"""Whole jobs: read the landed tables, run operators, write outputs."""
