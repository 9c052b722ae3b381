"""DataFrame-to-DataFrame transforms: reshaping, roll-ups, joins, checks."""
