"""DataFrame -> DataFrame operators: projections, joins, set operations, profiles and history."""
