"""Jobs that validate, load and merge raw files."""
