"""DataFrame operators: contracts, cursor, joins, SCD classifiers, merge and dedup."""
