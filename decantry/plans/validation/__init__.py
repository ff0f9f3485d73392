"""Pre-load constraint checks on the extract and post-load checks on the target."""
