"""Table-agnostic DataFrame operators: cleaning, profiling, joins, statistics,
line audits and keyed merges."""
