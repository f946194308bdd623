"""DataFrame-to-DataFrame steps of indexing and search."""
