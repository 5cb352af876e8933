"""DataFrame operators: flattening, quality checks, views and analyses."""
