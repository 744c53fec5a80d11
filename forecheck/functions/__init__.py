"""Column expressions: time, text parsing, geometry and scoring metrics."""
