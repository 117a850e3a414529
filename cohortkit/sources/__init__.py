"""Readers, loaders and table storage."""
