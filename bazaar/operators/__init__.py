"""Reusable DataFrame operators. Each takes DataFrames and a small spec and returns DataFrames."""
