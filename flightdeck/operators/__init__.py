"""DataFrame-to-DataFrame operators that answer the on-time questions."""
