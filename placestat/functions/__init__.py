"""Column expressions shared by the jobs: rounding, rates, text cleaning."""
