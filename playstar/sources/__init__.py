"""Readers: the warehouse's input tables, landed JSON lines, and their staging parsers."""
