"""DataFrame -> DataFrame steps: cleaning, joins, matching, statistics and preparation."""
