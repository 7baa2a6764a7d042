"""Column expressions: exact rounding, text keys and threshold labels."""
