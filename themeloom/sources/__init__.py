"""Readers and writers for input tables, output tables and data exchange formats."""
