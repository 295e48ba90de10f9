"""Report transformations that take input tables and return a DataFrame without writing to an output sink."""
