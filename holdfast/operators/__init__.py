"""DataFrame transformations that perform no writes other than checkpoints."""
