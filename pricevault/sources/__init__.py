"""Readers and writers for input tables, catalog files, the rate feed and transactional table stores."""
