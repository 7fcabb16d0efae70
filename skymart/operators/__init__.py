"""DataFrame transformations for cleaning, profiling, key assignment and validation of flight data."""
