"""Column expressions shared by all jobs: UTC time, text parsing, rounding, ratings and distance."""
