"""Incrementally maintained tables that match a full rebuild while applying only the changes from new rows."""
