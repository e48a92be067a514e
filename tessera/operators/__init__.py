"""DataFrame-to-DataFrame operators: deduplication, ordering, joins, checks and profiles."""
