"""Operators over whole DataFrames: normalization, audits, loads, capacity
checks, changes and reports."""
