"""Compact daily sketches that can be merged into estimates for any date range."""
