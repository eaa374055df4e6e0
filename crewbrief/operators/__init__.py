"""DataFrame operators: merges, allocation, registries, orders, grading, history, reports."""
