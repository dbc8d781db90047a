"""DataFrame operators: cleaning, joins, metrics, filters, reports and checks."""
