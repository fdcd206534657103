"""Column expressions for exact arithmetic, timestamps, CSV, seeded sampling and p-values."""
