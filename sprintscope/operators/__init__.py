"""DataFrame operators: sprint selection, filters, capacity joins, latest-row
picks, routing and model replies."""
