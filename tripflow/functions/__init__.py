"""Column expressions: trip metrics, time slots, labels and map projections."""
