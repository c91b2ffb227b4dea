"""Column expressions: ratios, codes, quarters, buckets and labels."""
