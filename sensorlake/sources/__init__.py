"""Data sources and sinks: input tables, the lake, Bronze files and scratch space."""
