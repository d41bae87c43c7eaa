"""Column expressions: text matching, business rules and payload field types."""
