"""Generic DataFrame operators: renames, joins, salting for hot keys, duplicates, latest versions, profiles, checks."""
