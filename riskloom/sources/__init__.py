"""Readers and writers for input tables, CSV extracts, snapshots, job outputs and keyed tables."""
