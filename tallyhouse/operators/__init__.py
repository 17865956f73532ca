"""DataFrame-to-DataFrame transformations. Column names are always chosen by the caller."""
