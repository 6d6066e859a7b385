"""Serve search and pagination requests from stored tables, reading only a small subset of the data per request."""
