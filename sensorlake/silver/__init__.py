"""Silver layer: parse raw text into typed readings and repair stored data."""
