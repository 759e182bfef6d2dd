"""Exact Jaccard similarity self-join over documents, with a pluggable tokenizer and index key scheme.

1. Deduplicate documents with identical token sets, keeping one representative.
2. Compute each token's document frequency and sort each set rarest token first. Prune sets that cannot reach the
   threshold because too many of their tokens occur in no other set.
3. Derive index keys from each set's prefix, such that any two similar sets share at least one key.
4. Verify the candidate pairs that share a key and pass the length and positional filters.

Tokens are 64-bit hashes. Rows with a null ``doc_id`` or no tokens never match. Rows with the same id are treated as
one document; if their texts differ, the text with the smallest hash is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import RaggedArray, concat_ranges, run_offsets, mix64
from footfall.llm.components import connected_components
from footfall.llm.frames import (
    document_id,
    prepare_join_keys,
    collect_most_frequent,
    chunk_text_batches,
    valid_utf8_text,
    with_text_columns,
)
from footfall.llm.packing import (
    PACKED_SCHEMA,
    bucket_count,
    bucket_by_hash,
    bucket_by_id,
    pack_records,
    build_records,
    unpack_records,
)
from footfall.sources.scratch import materialize

# A token's level is the bit length of its document frequency. Sentinels mark uncounted tokens and set-size records.
_POSTING_DTYPE = np.dtype([("token", np.uint64), ("doc", np.int64), ("level", np.int8)])
_UNCOUNTED, _SET_SIZE = 0, -1

_MAX_HOT_TOKENS = 500_000
_SETS_PER_BLOCK = 500


@dataclass(frozen=True)
class OrderedSets:
    """Token sets sorted rarest token first. Tokens unique to one set are omitted but still counted in ``sizes``."""

    tokens: RaggedArray
    levels: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class IndexKeys:
    """Index keys for the sets at ``rows``. ``reach`` is the maximum overlap with a set first matched on that key."""

    rows: np.ndarray
    keys: np.ndarray
    reach: np.ndarray


TokenSets = Callable[[pa.Array], RaggedArray]
KeyScheme = Callable[[OrderedSets, Fraction], Iterator[IndexKeys]]


def exact_threshold(threshold: float) -> Fraction:
    """Convert the threshold to its intended decimal fraction so borderline pairs use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap that a set of each size needs to reach the threshold."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def size_bands(
    sizes: np.ndarray, threshold: Fraction, band_edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (rows, bands) covering each set's own size band and the bands of its possible larger matches.

    A pair is joined in the band of its larger set.
    """
    first, last = (
        np.searchsorted(
            band_edges,
            [sizes, sizes * threshold.denominator // threshold.numerator],
            "right",
        )
        - 1
    )
    return np.repeat(np.arange(len(sizes)), last - first + 1), concat_ranges(
        first, last - first + 1
    )


def _estimate_hot_token_levels(texts: DataFrame, tokenize: TokenSets) -> pd.Series:
    """Estimate levels for the most frequent tokens, whose postings would cause skew if shuffled to a single task.

    Counts are summed only over batches where the token occurs in more than two sets. Undercounting is safe: it only
    changes the token order, and any order that is consistent across sets gives the same matches.
    """

    def count_frequent_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            tokens, doc_freqs = np.unique(
                tokenize(batch["text"]).values, return_counts=True
            )
            yield pa.record_batch(
                {
                    "token": tokens[doc_freqs > 2].view(np.int64),
                    "sets": doc_freqs[doc_freqs > 2],
                }
            )

    counts = (
        texts.mapInArrow(count_frequent_tokens, "token long, sets long")
        .groupBy("token")
        .agg(F.sum("sets").alias("sets"))
    )
    hot_tokens = collect_most_frequent(
        materialize(counts.where("sets >= 256")), "sets", _MAX_HOT_TOKENS
    )
    return pd.Series(
        np.frexp(hot_tokens["sets"].to_numpy())[1],
        hot_tokens["token"].to_numpy().view(np.uint64),
    )


def _build_set_index(
    texts: DataFrame,
    total_tokens: int,
    tokenize: TokenSets,
    key_scheme: KeyScheme,
    threshold: Fraction,
) -> DataFrame:
    """Return the sets that could have a match, with their shared tokens and index keys."""
    num_buckets = bucket_count(texts.sparkSession, total_tokens)
    hot_levels = texts.sparkSession.sparkContext.broadcast(
        _estimate_hot_token_levels(texts, tokenize)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            ids, first_indices = np.unique(
                batch["doc_id"].to_numpy(), return_index=True
            )
            sets = tokenize(batch["text"].take(first_indices))
            levels = hot_levels.value.reindex(
                sets.values, fill_value=_UNCOUNTED
            ).to_numpy()
            token_postings = build_records(
                _POSTING_DTYPE, sets.values, ids[sets.rows], levels
            )
            postings = np.concatenate(
                [
                    token_postings,
                    build_records(_POSTING_DTYPE, sets.lengths, ids, _SET_SIZE),
                ]
            )
            bucket_ids = bucket_by_hash(postings["token"], num_buckets)
            has_level = postings["level"] != _UNCOUNTED
            bucket_ids[has_level] = bucket_by_id(
                postings["doc"][has_level], num_buckets
            )
            yield pack_records(bucket_ids, postings)

    def assign_levels(bucket: pa.Table) -> pa.Table:
        postings = unpack_records(bucket["records"], _POSTING_DTYPE)
        is_uncounted = postings["level"] == _UNCOUNTED
        token_codes, _ = pd.factorize(postings["token"][is_uncounted])
        postings["level"][is_uncounted] = np.frexp(np.bincount(token_codes))[1][
            token_codes
        ]
        shared = postings[postings["level"] != 1]
        shared = shared.take(np.argsort(shared["doc"]))
        return pa.table(pack_records(bucket_by_id(shared["doc"], num_buckets), shared))

    def index_bucket(bucket: pa.Table) -> pa.Table:
        postings = unpack_records(bucket["records"], _POSTING_DTYPE)
        postings = postings.take(
            np.lexsort([postings["token"], postings["level"], postings["doc"]])
        )
        postings = postings.take(run_offsets(postings["token"], postings["doc"])[:-1])
        docs = RaggedArray(postings, run_offsets(postings["doc"]))
        size_records = postings[docs.offsets[:-1]]
        sizes = size_records["token"].astype(np.int64)
        eligible_rows = np.flatnonzero(
            (sizes > 0) & (docs.lengths - 1 >= min_overlap(sizes, threshold))
        )
        docs = docs.take(eligible_rows)
        docs = docs.where(docs.values["level"] != _SET_SIZE)
        sets = OrderedSets(
            docs.holding(docs.values["token"]),
            docs.values["level"],
            sizes[eligible_rows],
        )
        key_batches = [
            (batch.rows, batch.keys.view(np.int64), batch.reach)
            for batch in key_scheme(sets, threshold)
        ]
        key_rows, key, max_overlap = map(np.concatenate, zip(*key_batches))
        order = np.argsort(key_rows, kind="stable")
        keys = pa.StructArray.from_arrays(
            [key[order], max_overlap[order]], ["key", "reach"]
        )
        return pa.table(
            {
                "doc": size_records["doc"][eligible_rows],
                "size": sets.sizes,
                "tokens": docs.holding(sets.tokens.values.astype(np.int64)).to_arrow(),
                "keys": RaggedArray(
                    keys,
                    np.searchsorted(key_rows[order], np.arange(len(eligible_rows) + 1)),
                ).to_arrow(),
            }
        )

    counted_postings = (
        texts.mapInArrow(emit_postings, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(assign_levels, PACKED_SCHEMA)
    )
    schema = "doc long, size long, tokens array<long>, keys array<struct<key: long, reach: long>>"
    return counted_postings.groupBy("bucket").applyInArrow(index_bucket, schema)


class SetJoin:
    """Document index for a set-similarity self-join. ``tokenize`` returns the distinct tokens of each text."""

    def __init__(
        self,
        docs: DataFrame,
        tokenize: TokenSets,
        key_scheme: KeyScheme,
        threshold: float,
    ) -> None:
        self._threshold = exact_threshold(threshold)

        def fingerprint_sets(texts: pa.Array) -> list[pa.Array]:
            sets = tokenize(texts)
            checksums = sets.sums(), sets.holding(mix64(sets.values)).sums()
            return [
                pa.array(sets.lengths),
                *(pa.array(checksum.view(np.int64)) for checksum in checksums),
            ]

        texts = docs.select(
            document_id(),
            valid_utf8_text().alias("text"),
            F.xxhash64("text").alias("text_hash"),
        )
        self._rows = materialize(
            with_text_columns(
                texts, fingerprint_sets, "size long, sum long, check long"
            ).drop("text")
        )
        row_key = ["doc_id", "text_hash"]
        set_key = ["size", "sum", "check"]
        valid_rows = self._rows.where("doc_id is not null and size > 0")
        dedup_aggs = [
            F.min_by(name, "text_hash").alias(name) for name in ["text_hash", *set_key]
        ]
        distinct_docs = materialize(valid_rows.groupBy("doc_id").agg(*dedup_aggs))
        first_text_hash = F.min_by("text_hash", "doc_id").alias("text_hash")
        distinct_sets = materialize(
            distinct_docs.groupBy(set_key).agg(
                F.min("doc_id").alias("doc_id"), first_text_hash
            )
        )
        representatives = distinct_sets.select(
            *set_key, F.col("doc_id").alias("representative")
        )
        self._members = distinct_docs.join(representatives, set_key).select(
            "doc_id", "representative"
        )

        duplicate_keys = prepare_join_keys(
            valid_rows.select(row_key).join(distinct_sets, row_key, "left_anti")
        )
        texts = (
            texts.where("doc_id is not null")
            .join(duplicate_keys, row_key, "left_anti")
            .drop("text_hash")
        )
        total_tokens = distinct_sets.agg(F.sum("size")).first()[0] or 0
        self._sets = materialize(
            _build_set_index(texts, total_tokens, tokenize, key_scheme, self._threshold)
        )

    def _may_link(self, other_prefix: str) -> Column:
        """Return a predicate for whether two distinct sets can meet the threshold, given their sizes and ``reach``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        max_overlap = F.least(
            "reach",
            f"{other_prefix}_reach",
            F.greatest("size", f"{other_prefix}_size") - 1,
        )
        return (
            max_overlap * (numerator + denominator)
            >= (F.col("size") + F.col(f"{other_prefix}_size")) * numerator
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the (``other``, ``doc``) candidate pairs that meet the threshold, with their ``similarity``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        sets = self._sets.select("doc", "size", "tokens")
        overlap = F.size(F.array_intersect("tokens", "other_tokens")).cast("long")
        union_size = F.col("size") + F.col("other_size") - F.col("overlap")
        ordered_pairs = pairs.select(
            F.least("doc", "other"), F.greatest("doc", "other")
        ).toDF("other", "doc")
        return (
            materialize(ordered_pairs.distinct())
            .join(sets, "doc")
            .join(sets.toDF("other", "other_size", "other_tokens"), "other")
            .select(
                "other",
                "doc",
                "size",
                "other_size",
                F.explode(F.array(overlap)).alias("overlap"),
            )
            .where(F.col("overlap") * denominator >= union_size * numerator)
            .select("other", "doc", (F.col("overlap") / union_size).alias("similarity"))
        )

    def _candidates(self, probes: DataFrame, postings: DataFrame) -> DataFrame:
        """Return probe and posting pairs that share a key, differ in ``component`` and could meet the threshold.

        Probes are first joined to the few distinct (``size``, ``reach``) groups under each key, and only then to the
        sets in those groups, salted into blocks. A hot key therefore produces only the pairs that pass the filter,
        spread across many tasks.
        """
        group_key = ["key", "size", "reach"]
        groups = materialize(
            postings.groupBy(group_key).agg(
                F.ceil(F.count("*") / _SETS_PER_BLOCK).alias("blocks")
            )
        )
        probe_side = probes.select(*group_key, "doc", "component").toDF(
            "key", "other_size", "other_reach", "other", "side"
        )
        salts = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        probe_side = materialize(
            probe_side.join(groups, "key")
            .where(self._may_link("other"))
            .withColumn("block", salts)
        )
        salted_postings = postings.join(groups, group_key).withColumn(
            "block", F.pmod(F.xxhash64("doc"), "blocks")
        )
        return (
            probe_side.join(salted_postings, [*group_key, "block"])
            .where("side != component")
            .select("doc", "other")
        )

    def _postings(self) -> DataFrame:
        return self._sets.select(
            "doc",
            "size",
            (F.col("size") - F.size("tokens")).alias("own"),
            F.inline("keys"),
        )

    def members(self) -> DataFrame:
        """Map each non-null ``doc_id`` with tokens to its ``representative``, the smallest id with the same set."""
        return self._members

    def pairs(self) -> DataFrame:
        """Return each matching pair of representatives once: ``first_id`` < ``second_id``, and ``similarity``."""
        postings = self._postings().withColumn("component", F.col("doc"))
        return self._verified(self._candidates(postings, postings)).toDF(
            "first_id", "second_id", "similarity"
        )

    def components(self) -> DataFrame:
        """Return each input row's ``doc_id``, set ``size`` and ``component_id``, the smallest id in its component.

        This avoids enumerating every edge in a large connected component. Each set is first compared with the hub of
        each of its keys, the set with the fewest unshared tokens. Only sets left outside their hub's component then
        probe for further matches.
        """
        postings = self._postings()
        hub = F.min(
            F.struct("own", "doc", (-F.col("reach")).alias("reach"), "size")
        ).alias("hub")
        hubs = materialize(
            postings.groupBy("key")
            .agg(hub, F.count("*").alias("sets"))
            .where("sets > 1")
            .selectExpr(
                "key",
                "sets",
                "hub.doc as other",
                "hub.size as hub_size",
                "-hub.reach as hub_reach",
            )
        )
        hub_pairs = materialize(postings.join(hubs, "key").where("doc != other"))
        roots = connected_components(
            self._verified(hub_pairs.where(self._may_link("hub"))).drop("similarity")
        )

        labelled_postings = materialize(
            hub_pairs.where("sets > 2")
            .join(roots.toDF("doc", "root"), "doc", "left")
            .join(roots.toDF("other", "hub_root"), "other", "left")
            .withColumn("component", F.coalesce("root", "doc"))
            .withColumn(
                "is_stray", F.col("component") != F.coalesce("hub_root", "other")
            )
            .select("key", "size", "reach", "doc", "component", "is_stray")
        )
        cross_edges = materialize(
            self._verified(
                self._candidates(labelled_postings.where("is_stray"), labelled_postings)
            ).drop("similarity")
        )
        if not cross_edges.isEmpty():
            roots = connected_components(roots.union(cross_edges))

        labels = self._members.join(
            roots.toDF("representative", "root"), "representative", "left"
        )
        component = F.coalesce("root", "representative", "doc_id").alias("component_id")
        return self._rows.join(labels, "doc_id", "left").select(
            "doc_id", "size", component
        )
