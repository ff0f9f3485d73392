"""Verify that a load lost no data and report the impact of the mapping rules."""
