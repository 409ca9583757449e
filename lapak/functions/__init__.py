"""Column expressions and helpers: cleaning, numbers, formatting, ordering and statistics."""
