"""Fire weather and smoke reports per zone."""
