"""Column expression helpers that take column names and use only built-ins. ``*_sql`` variants return SQL strings."""
