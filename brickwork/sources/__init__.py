"""Readers of the input tables, parsers of release files and grids, and sinks."""
