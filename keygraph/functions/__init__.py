"""Column expressions shared by the operators: text patterns, cleaning and sort keys."""
