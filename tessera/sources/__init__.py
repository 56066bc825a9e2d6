"""Readers, page extraction and table stores."""
