"""DataFrame-to-DataFrame transformations, parameterized by column names and rule tables."""
