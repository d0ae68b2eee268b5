"""Sensor fleet health: coverage, outages, batteries and faults."""
