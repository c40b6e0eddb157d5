"""Column expressions for sales rows, date ids and delimited text."""
