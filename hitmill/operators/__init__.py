"""DataFrame-to-DataFrame operators, from raw field parsing to visit analysis."""
