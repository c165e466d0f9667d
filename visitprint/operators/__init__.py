"""Skew-resistant DataFrame operators that keep results exact and partitions balanced when one key dominates."""
