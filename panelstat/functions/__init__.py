"""Column-level functions: scalar helpers and distribution functions."""
