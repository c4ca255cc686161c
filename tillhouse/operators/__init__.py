"""DataFrame transformations: sorting, statistics, cleaning, modelling, validation and merges."""
