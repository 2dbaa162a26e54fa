"""DataFrame operators: period changes and other window indicators, grid
layout recovery, joins and set operations, aggregates and load policies.

Every operator takes the key columns of the series or documents it works on,
so one call handles any number of them at once."""
