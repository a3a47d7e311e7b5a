"""DataFrame-to-DataFrame operators: windows, joins, aggregates, checks, orderings."""
