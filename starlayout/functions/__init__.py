"""Column expressions: UTC calendar arithmetic, durations, text folding."""
