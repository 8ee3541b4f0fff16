"""Column expressions for line keys, the lateness rule, cell parsing, HTML and email fields."""
