"""Size-balanced shards that each cover a narrow range of metadata values, so that readers can prune most of them.

A k-d tree is built level by level. Every node is split along its widest dimension at the byte-weighted median, which is
found by histogram refinement: each pass sums the bytes per bucket and narrows the search to the median's bucket.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from footfall.llm.frames import restore_columns, alias_columns_by_position
from footfall.operators.rows import evaluate_once, get_shuffle_partitions
from footfall.sources.scratch import materialize

# A row's sort key for a dimension packs, from high to low bits, its coordinate, text hash and id hash.
_COORDINATE_BITS = 16
_TEXT_BITS = 30
_ID_BITS = 16
_HISTOGRAM_CELLS = 1 << 16


def document_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus one for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


@dataclass
class _SplitNode:
    """A k-d tree node covering ``leaves`` shards numbered from ``first``. Keys >= ``cut`` go to the right child."""

    first: int
    leaves: int
    bytes_before: int
    axis: int = 0
    cut: int = 1 << 62
    bytes_before_cut: int = 0

    @property
    def middle(self) -> int:
        return self.first + self.leaves // 2

    def children(self) -> list[_SplitNode]:
        left = _SplitNode(self.first, self.leaves // 2, self.bytes_before)
        return [
            left,
            _SplitNode(self.middle, self.leaves - left.leaves, self.bytes_before_cut),
        ]


def _lookup_by_node(values: dict[int, int]) -> Column:
    """Look up the value for a row's node in a literal array, returning null for nodes missing from ``values``."""
    lookup = [values.get(node_id) for node_id in range(max(values) + 1)]
    return F.get(F.from_json(F.lit(json.dumps(lookup)), "array<long>"), "shard")


def _hash_bits(value: Column | str, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 64 - bits)


def _coordinate(docs: DataFrame, dimension: Column) -> Column:
    """Min-max scale a numeric dimension, mapping null and non-finite values to 0. Hash a non-numeric dimension."""
    if not isinstance(docs.select(dimension).schema[0].dataType, NumericType):
        return _hash_bits(dimension, _COORDINATE_BITS)
    value = F.when(
        F.abs(dimension.cast("double")) < float("inf"), dimension.cast("double")
    )
    low, high = docs.agg(F.min(value), F.max(value)).first()
    scaled = (
        F.lit(0.0)
        if low == high
        else F.coalesce((value - low) / (high - low), F.lit(0.0))
    )
    return (scaled * ((1 << _COORDINATE_BITS) - 1)).cast("long")


def _keys(docs: DataFrame, dimensions: Sequence[Column | str]) -> Column:
    tiebreaker = F.shiftleft(
        _hash_bits(F.ifnull("text", F.lit("")), _TEXT_BITS), _ID_BITS
    ) + _hash_bits("doc_id", _ID_BITS)
    coordinates = (
        _coordinate(docs, F.col(dim) if isinstance(dim, str) else dim)
        for dim in dimensions
    )
    return F.array(
        *(
            F.shiftleft(coordinate, _TEXT_BITS + _ID_BITS) + tiebreaker
            for coordinate in coordinates
        )
    )


def _compute_node_bounds(
    points: DataFrame, nodes: list[_SplitNode], num_axes: int
) -> dict[int, list[tuple[int, int]]]:
    """Return the minimum and maximum key along every axis for each non-empty node."""
    bound_exprs = [
        F.struct(F.min(F.col("keys")[axis]), F.max(F.col("keys")[axis]))
        for axis in range(num_axes)
    ]
    node_points = points.where(
        _lookup_by_node({node.first: 1 for node in nodes}).isNotNull()
    )
    return {
        node_id: bounds
        for node_id, *bounds in node_points.groupBy("shard").agg(*bound_exprs).collect()
    }


def _axis_widths(bounds: list[tuple[int, int]]) -> list[int]:
    return [
        (high >> _TEXT_BITS + _ID_BITS) - (low >> _TEXT_BITS + _ID_BITS)
        for low, high in bounds
    ]


def _split_at_medians(
    points: DataFrame,
    nodes: list[_SplitNode],
    search_ranges: dict[int, tuple[int, int]],
    shard_bytes: float,
    tolerance: float,
) -> None:
    """Narrow each node's key range around its median, and set its cut to the nearer edge of the remaining range.

    Each split targets the cumulative size of all preceding shards, so rounding errors do not accumulate across splits.
    """
    nodes_by_id = {node.first: node for node in nodes}
    key = F.get(
        "keys", _lookup_by_node({node.first: node.axis for node in nodes}).cast("int")
    )
    while search_ranges:
        bucket_bits = max((_HISTOGRAM_CELLS // len(search_ranges)).bit_length() - 1, 3)
        lows, highs, shifts = {}, {}, {}
        for node_id, (low, high) in search_ranges.items():
            min_shift = 0 if low >> _ID_BITS == high >> _ID_BITS else _ID_BITS
            lows[node_id], highs[node_id] = low, high
            shifts[node_id] = max((high - low).bit_length() - bucket_bits, min_shift)
        histograms = (
            points.select("shard", "size", key.alias("key"))
            .where(F.col("key").between(_lookup_by_node(lows), _lookup_by_node(highs)))
            .groupBy(
                "shard",
                F.call_function(
                    "shiftright", "key", _lookup_by_node(shifts).cast("int")
                ).alias("bucket"),
            )
            .agg(
                F.min("key").alias("low"),
                F.max("key").alias("high"),
                F.sum("size").alias("bytes"),
            )
            .toArrow()
            .to_pandas()
        )
        search_ranges = {}
        for node_id, buckets in histograms.sort_values("bucket").groupby("shard"):
            node = nodes_by_id[node_id]
            target = node.middle * shard_bytes
            buckets = buckets.assign(
                end=buckets["bytes"].cumsum() + node.bytes_before_cut
            )
            median = buckets.iloc[buckets["end"].iloc[:-1].searchsorted(target)]
            low, high, end = median[["low", "high", "end"]].tolist()
            start = end - int(median["bytes"])
            node.cut, node.bytes_before_cut = (
                (low, start) if target - start < end - target else (high + 1, end)
            )
            is_single_text = low >> _ID_BITS == high >> _ID_BITS
            if low != high and not (
                is_single_text and abs(node.bytes_before_cut - target) <= tolerance
            ):
                search_ranges[node.first], node.bytes_before_cut = (low, high), start


def _route_to_children(df: DataFrame, level: list[_SplitNode]) -> DataFrame:
    """Move rows one level down the tree. ``shard`` holds the first leaf of a row's node, which serves as its id."""
    key = F.get(
        "keys", _lookup_by_node({node.first: node.axis for node in level}).cast("int")
    )
    goes_right = key >= _lookup_by_node({node.first: node.cut for node in level})
    right_child = _lookup_by_node({node.first: node.middle for node in level}).cast(
        "int"
    )
    return evaluate_once(
        df, "shard", F.when(goes_right, right_child).otherwise(F.col("shard"))
    )


def _build_kd_tree(
    points: DataFrame, num_axes: int, shards: int, shard_bytes: float, tolerance: float
) -> Iterator[list[_SplitNode]]:
    """Yield the split nodes of each level. Axis widths are normalized by the whole table's width on the same axis."""
    level, root_widths = [_SplitNode(0, shards, 0)], None
    while level := [node for node in level if node.leaves > 1]:
        bounds = _compute_node_bounds(points, level, num_axes)
        search_ranges = {}
        for node in level:
            node.bytes_before_cut = node.bytes_before
            if node.first in bounds:
                widths = _axis_widths(bounds[node.first])
                root_widths = root_widths or widths
                node.axis = max(
                    range(num_axes),
                    key=lambda axis: widths[axis] / max(root_widths[axis], 1),
                )
                search_ranges[node.first] = bounds[node.first][node.axis]
        _split_at_medians(points, level, search_ranges, shard_bytes, tolerance)
        yield level
        points, level = _route_to_children(points, level), [
            child for node in level for child in node.children()
        ]


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    duplicate_tolerance: float = 0.03,
    subpartition_bytes: int = 256 << 20,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within it, both contiguous from 0, replacing columns of those names.

    Pass either ``target_bytes`` or the number of ``shards``. Duplicate texts with identical metadata share a shard,
    unless that would move a boundary by more than ``duplicate_tolerance`` times the shard size and by more than half
    the largest document.

    Null dimensions and ids are treated as ordinary values, and a null text has the same size as an empty one. Texts are
    never split, so a few very long ones can leave a shard empty. Rows with the same id, text and metadata share a shard
    and get distinct slots. Empty input produces empty output.

    The tree is built from a narrow table of keys and has one leaf per shard. The texts are shuffled once, into
    subpartitions (``piece``) of at most about ``subpartition_bytes``. A slot is the row's index within its subpartition
    plus the row count of the shard's preceding subpartitions.
    """
    if (
        (target_bytes is None) == (shards is None)
        or (target_bytes or shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either target_bytes or shards as a positive number"
        )
    keyed_docs = docs.select(
        *alias_columns_by_position(docs),
        "doc_id",
        document_size().alias("size"),
        _keys(docs, dimensions).alias("keys"),
        F.lit(0).alias("shard"),
    )
    points = materialize(keyed_docs.select("size", "keys", "shard"))
    total_bytes, max_doc_bytes = (
        value or 1 for value in points.agg(F.sum("size"), F.max("size")).first()
    )
    shards = shards or -(-total_bytes // target_bytes)
    shard_bytes = total_bytes / shards

    for level in _build_kd_tree(
        points,
        len(dimensions),
        shards,
        shard_bytes,
        max(duplicate_tolerance * shard_bytes, max_doc_bytes / 2),
    ):
        points, keyed_docs = _route_to_children(points, level), _route_to_children(
            keyed_docs, level
        )

    num_subpartitions = (
        max(
            int(shard_bytes // subpartition_bytes),
            2 * get_shuffle_partitions(docs.sparkSession) // shards,
        )
        + 1
    )
    subpartition = F.pmod(F.xxhash64("keys"), F.lit(num_subpartitions)).alias("piece")
    preceding_rows = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - F.col("count")
    offsets = materialize(
        points.groupBy("shard", subpartition)
        .count()
        .select("shard", "piece", preceding_rows.alias("offset"))
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("shard", "piece").orderBy("doc_id", F.col("keys")[0])
        )
        - 1
    )
    sharded_docs = keyed_docs.select("*", subpartition).join(
        offsets, ["shard", "piece"]
    )
    return restore_columns(
        sharded_docs.withColumn("slot", F.col("offset") + row_index),
        docs,
        "shard",
        "slot",
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> DataFrame:
    """Write the result of ``assign_shards`` to a new directory as Parquet partitioned by shard, and read it back."""
    sharded_docs.write.partitionBy("shard").parquet(output_dir)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(
        output_dir
    )
