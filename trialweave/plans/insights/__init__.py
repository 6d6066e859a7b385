"""Summaries of trials, compounds and the links between them."""
