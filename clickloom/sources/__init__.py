"""Read and write logs, tables, ledgers and models at caller-supplied paths."""
