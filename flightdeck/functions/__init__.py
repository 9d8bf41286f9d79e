"""Column expressions: CSV tokenising, value checks, rounding, slots, messages."""
