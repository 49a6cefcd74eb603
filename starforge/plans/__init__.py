"""Warehouse jobs composed from the operators: layers, analyses, reports, checks."""
