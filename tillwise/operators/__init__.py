"""DataFrame transformations that implement the core analytics."""
