"""Refresh the catalog and build the published outputs derived from it."""
