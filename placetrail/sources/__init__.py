"""Readers, declared schemas, validation and table writers."""
