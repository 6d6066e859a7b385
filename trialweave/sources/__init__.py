"""Readers for tables and raw files, and writers for published outputs and stored tables."""
