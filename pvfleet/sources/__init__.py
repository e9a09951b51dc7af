"""Typed sources: table scans with declared schemas and the database copy."""
