"""Keep extracts and loaded targets in sync with ongoing source changes."""
