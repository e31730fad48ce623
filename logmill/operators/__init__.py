"""DataFrame operators: parsers, enrichers, filters and aggregations."""
