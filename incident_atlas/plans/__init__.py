"""End-to-end jobs that read from input paths, compose the operators and publish their outputs."""
