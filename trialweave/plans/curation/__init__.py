"""Worklists for the curators who maintain the catalog, the spelling rules and the ignore list."""
