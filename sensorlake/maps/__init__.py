"""Daily risk and smoke on latitude and longitude grids."""
