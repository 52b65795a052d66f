"""Column expressions. Arguments can be Columns or SQL expression strings."""
