"""Column expressions shared by the operators: time buckets, orderings, payload parsing, medians."""
