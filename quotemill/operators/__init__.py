"""DataFrame transformations. They take no paths and write only checkpoints."""
