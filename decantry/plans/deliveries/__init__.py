"""Process extracts delivered by other offices as raw text, with one row per file record."""
