"""Sessions, shared storage and small DataFrame helpers that all jobs use."""
