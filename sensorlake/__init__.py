"""A Bronze, Silver and Gold data lake for weather and smoke sensors, with the reports built on it."""

__version__ = "0.1.0"
