"""DataFrame transformations: parsing, encoding, labelling, counting, sampling and profiling."""
