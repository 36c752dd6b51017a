"""DataFrame transformations that implement the sync steps, and their shared helpers."""
