"""Row-level rules as Spark SQL expression strings, usable in both projections and view definitions."""
