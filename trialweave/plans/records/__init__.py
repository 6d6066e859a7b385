"""Jobs that process fetched registry records."""
