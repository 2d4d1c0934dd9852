"""Silver layer: filter each feed, cast types and standardize column names, without a shuffle."""
