"""Enrich and profile the flat catalog file, and load it into the operational tables."""
