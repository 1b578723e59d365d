"""DataFrame transformations that keep partitions balanced regardless of key skew."""
