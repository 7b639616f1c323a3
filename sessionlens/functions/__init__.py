"""Column expressions shared by the operators: parsing, buckets and ratios."""
