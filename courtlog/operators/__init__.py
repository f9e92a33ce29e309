"""Reusable DataFrame operators: latest row per key, ordered positions, rolling means,
top-k per group, wide-to-long reshapes and merges into stored tables."""
