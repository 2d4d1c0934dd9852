"""Schemas, file formats and readers for the raw feeds."""
