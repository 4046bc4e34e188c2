"""Column expressions shared by the operators. Nothing here reads, writes or shuffles data."""
