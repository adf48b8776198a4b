"""Column expressions used by the operators: JSON, periods, text and growth."""
