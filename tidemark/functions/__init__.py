"""Column-expression helpers: exact decimal math, bucket arithmetic, ids and parsing."""
