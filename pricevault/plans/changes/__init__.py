"""Batch inserts, currency updates and cascading deletes for the operational tables."""
