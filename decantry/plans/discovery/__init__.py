"""Profile source data before migration and suggest rules and repairs for cases the load misses.

Suggestions are written separately from the lookup and target tables and never change derived values.
"""
