"""Readers of the input tables and conformers of incoming files."""
