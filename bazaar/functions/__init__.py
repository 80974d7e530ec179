"""Column expressions: strict casts, GMV, lateness, day counts, exact ratios."""
