"""The data quality gate that runs before Gold is published, and the reports that explain its results."""
