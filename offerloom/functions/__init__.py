"""Domain-independent DataFrame utilities: ranking, joins, random sampling, graphs and lineage."""
