"""Readers of the raw log and the landing lines, and the warehouse's table sinks."""
