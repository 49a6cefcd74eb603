"""Generic DataFrame operators: cleansing, keys, joins, aggregation, quality."""
