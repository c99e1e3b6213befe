"""DataFrame transformations that are independent of where the input tables are stored."""
