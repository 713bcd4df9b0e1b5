"""General DataFrame operators: joins, ordering, quantiles, cleaning and dimensions."""
