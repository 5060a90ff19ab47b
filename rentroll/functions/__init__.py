"""Column helpers: reporting dates, numeric rounding, distributed positions."""
