"""Generic DataFrame operators, independent of the parking domain. All of them handle heavily skewed keys."""
