"""Column expressions shared by the operators: keys, labels, ranks."""
