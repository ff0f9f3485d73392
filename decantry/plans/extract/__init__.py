"""Convert between nested source records and flat files and tables."""
