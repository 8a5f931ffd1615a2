"""Schemas, dataset tables, CSV/TSV/JSON files, the shared work folder and the writer lock."""
