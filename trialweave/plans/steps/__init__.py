"""Individual pipeline steps that can be run standalone to inspect intermediate results."""
