"""Skew-resistant primitives that stay parallel when a hot key holds a large share of the rows.

They are domain-agnostic. Each replaces a window, self-join or aggregation that would otherwise
process an entire group in a single task.
"""
