"""DataFrame operators: transforms, joins, aggregates, keyed state, quality checks, telemetry."""
