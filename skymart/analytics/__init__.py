"""Reports over the star schema and the raw source data."""
