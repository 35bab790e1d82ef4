"""Materialised tables updated incrementally from new and corrected records, without a full rebuild."""
