"""Column expressions for JSON parsing, type casting, timestamps, arrays and exact arithmetic."""
