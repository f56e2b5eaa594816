"""Table-level jobs built from the operators and column functions."""
