"""DataFrame transformations that process any number of symbols at once."""
