"""Column-expression helpers: bands, exact percentages, display formats, time buckets."""
