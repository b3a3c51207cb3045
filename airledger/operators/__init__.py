"""DataFrame transformations. Each one processes any number of stations at once."""
