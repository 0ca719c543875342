"""Column builders: metric rules, aggregates and text functions."""
