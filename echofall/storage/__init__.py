"""Storage utilities for jobs: shared scratch space, marker files and tables updated in place."""
