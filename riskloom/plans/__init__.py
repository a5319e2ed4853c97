"""Composed jobs: each function reads the landed tables under a root folder
and returns the DataFrame of one report."""
