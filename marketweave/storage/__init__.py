"""Storage with atomic writes that are safe to retry after a failure."""
