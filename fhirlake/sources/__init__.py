"""Schemas, readers and writers for bundle lines, flat tables and reports."""
