"""Scans and sinks: source tables, the layered table store and shapefiles."""
