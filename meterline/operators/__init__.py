"""Generic DataFrame operators with no taxi-specific logic.

Each operator's docstring states what bounds the work per task. Unless noted otherwise, operators tolerate
skewed data, where a single group holds a large share of the rows.
"""
