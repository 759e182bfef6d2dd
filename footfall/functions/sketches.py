"""Mergeable, bounded-size sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Both sketches keep 2**14 entries, for a standard error of about 0.8%.
_LOG2_ENTRIES = 14


def hll_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch (up to about 16 KB). Values are hashed first, as the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), _LOG2_ENTRIES)


def theta_sketch(column: str) -> Column:
    """Build a theta sketch (up to about 128 KB). Unlike HyperLogLog, it supports intersection."""
    return F.theta_sketch_agg(F.xxhash64(column), _LOG2_ENTRIES)


def union_size(left_col: str, right_col: str) -> Column:
    """Estimate the cardinality of the union of two ``theta_sketch`` columns."""
    return F.theta_sketch_estimate(F.theta_union(left_col, right_col, _LOG2_ENTRIES))


def intersection_size(left_col: str, right_col: str) -> Column:
    """Estimate the cardinality of the intersection of two ``theta_sketch`` columns."""
    return F.theta_sketch_estimate(F.theta_intersection(left_col, right_col))
