"""Warehouse models implemented as DataFrame transformations with no I/O."""
