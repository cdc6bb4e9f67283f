"""Composed jobs: each reads the panel tables from a folder and returns a DataFrame."""
