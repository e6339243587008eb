"""The helpers that run inside tasks, each on a bounded slice of texts or on a bounded sample."""
