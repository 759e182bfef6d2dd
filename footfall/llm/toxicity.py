"""Toxicity scoring with k-nearest neighbours over labelled examples.

Each text is a TF-IDF vector over the discriminative terms, plus one dimension for all other words, so that one insult
has less weight in a long text than in a short one. The nearest examples by exact cosine similarity cast a
distance-weighted vote. Platt scaling, fitted on the examples' leave-one-out votes, calibrates it to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import RaggedArray, prefix_sums
from footfall.llm.block_max import BlockMaxIndex, SparseVectors
from footfall.llm.frames import (
    batch_udf,
    document_id,
    broadcast_object,
    chunk_text_batches,
    valid_utf8_text,
    with_text_columns,
)
from footfall.llm.telling_terms import first_matching_term, select_discriminative_terms
from footfall.llm.words import WordSpans
from footfall.operators.rows import top_n_per_group
from footfall.sources.scratch import materialize

# Weight of the dimension for all other words. For comparison, a word found in every document has an IDF of 1.
_OTHER_WORDS_WEIGHT = 0.3
# Keeps the weight of an identical example finite.
_MIN_DISTANCE = 0.05
_NUM_EVIDENCE_EXAMPLES = 3


def count_terms(texts: pa.Array, terms: pd.Index) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's non-zero dimensions and their counts. The last dimension counts unmatched words, plus one."""
    term_ids = first_matching_term(WordSpans.alphanumeric(texts), terms)
    matched = term_ids.where(term_ids.values < len(terms))
    ids_with_other = np.insert(matched.values, matched.offsets[1:], len(terms))
    dimensions, counts = RaggedArray(
        ids_with_other, matched.offsets + np.arange(len(term_ids) + 1)
    ).counted()
    counts[dimensions.offsets[1:] - 1] += term_ids.lengths - matched.lengths
    return dimensions, counts


def normalized_tfidf_vectors(
    dimensions: RaggedArray, counts: np.ndarray, idf: np.ndarray
) -> SparseVectors:
    weights = np.sqrt(counts) * idf[dimensions.values]
    return SparseVectors(
        dimensions,
        weights / np.sqrt(np.bincount(dimensions.rows, weights**2))[dimensions.rows],
    )


def _knn_log_odds(
    cosines: np.ndarray, toxic_shares: np.ndarray, is_neighbour: np.ndarray
) -> np.ndarray:
    """Return the log-odds of the neighbours' labels, weighted by inverse squared distance."""
    weights = is_neighbour / (1 - cosines + _MIN_DISTANCE) ** 2
    weighted_share = (weights * toxic_shares).sum(axis=1) / np.maximum(
        weights.sum(axis=1), 1e-9
    )
    return np.log((weighted_share + 0.01) / (1.01 - weighted_share))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_platt_scaling(
    log_odds: np.ndarray, num_toxic: np.ndarray, num_clean: np.ndarray
) -> np.ndarray:
    """Fit a logistic curve to the toxic and clean counts at each ``log_odds`` value. Return its slope and intercept."""
    targets = num_toxic * (num_toxic.sum() + 1) / (num_toxic.sum() + 2) + num_clean / (
        num_clean.sum() + 2
    )
    design = np.column_stack([log_odds, np.ones(len(log_odds))])
    coefficients = np.zeros(2)
    ridge = 1e-3
    for _ in range(30):
        probs = _sigmoid(design @ coefficients)
        gradient = (
            design.T @ ((num_toxic + num_clean) * probs - targets)
            + ridge * coefficients
        )
        hessian = design.T * (
            (num_toxic + num_clean) * probs * (1 - probs)
        ) @ design + ridge * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient)
    return coefficients


class ToxicityModel:
    """A k-NN classifier. Examples with identical vectors form one neighbour, labelled with their toxic fraction."""

    def __init__(
        self, terms: pd.Index, idf: np.ndarray, examples: pa.Table, neighbours: int
    ) -> None:
        self.terms = terms
        self.idf = idf
        self.neighbours = neighbours
        dimensions, counts = (
            RaggedArray.of_arrow(examples[name].combine_chunks())
            for name in ("dimensions", "counts")
        )
        vectors = normalized_tfidf_vectors(dimensions, counts.values, idf)
        unique_rows, inverse = vectors.distinct()
        self._index = BlockMaxIndex(vectors.take(unique_rows), len(idf))
        group_sizes = np.bincount(inverse)
        num_toxic = np.bincount(inverse, examples["toxic"].to_numpy())
        self._doc_ids = examples["doc_id"].to_numpy()[unique_rows]
        self._toxic_share = np.append(num_toxic / group_sizes, 0.0)

        rows, cosines = self._index.nearest(vectors.take(unique_rows), neighbours + 1)
        is_self = rows == np.arange(len(unique_rows))[:, None]
        is_neighbour = (rows >= 0) & ~(is_self & (group_sizes == 1)[:, None])
        is_neighbour &= is_neighbour.cumsum(axis=1) <= neighbours
        log_odds = []
        for held_out_label in (1, 0):
            remaining_share = np.clip(
                (num_toxic - held_out_label) / np.maximum(group_sizes - 1, 1), 0, 1
            )
            log_odds.append(
                _knn_log_odds(
                    cosines,
                    np.where(
                        is_self, remaining_share[:, None], self._toxic_share[rows]
                    ),
                    is_neighbour,
                )
            )
        zeros = np.zeros(len(unique_rows))
        coefficients = _fit_platt_scaling(
            np.concatenate(log_odds),
            np.append(num_toxic, zeros),
            np.append(zeros, group_sizes - num_toxic),
        )
        self._slope, self._intercept = (
            coefficients if len(unique_rows) else (0.0, -np.inf)
        )

    def judge(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's toxicity score and nearest examples."""
        vectors = normalized_tfidf_vectors(*count_terms(texts, self.terms), self.idf)
        unique_rows, inverse = vectors.distinct()
        rows, cosines = (
            result[inverse]
            for result in self._index.nearest(
                vectors.take(unique_rows), self.neighbours
            )
        )
        scores = _sigmoid(
            self._slope * _knn_log_odds(cosines, self._toxic_share[rows], rows >= 0)
            + self._intercept
        )
        is_evidence = (rows >= 0) & (
            np.arange(self.neighbours) < _NUM_EVIDENCE_EXAMPLES
        )
        fields = [
            self._doc_ids[rows[is_evidence]],
            cosines[is_evidence],
            self._toxic_share[rows[is_evidence]],
        ]
        examples = pa.StructArray.from_arrays(
            fields, ["example_id", "cosine", "toxic_share"]
        )
        return (
            pa.array(scores),
            RaggedArray(examples, prefix_sums(is_evidence.sum(axis=1))).to_arrow(),
        )


def _inverse_document_frequencies(texts: DataFrame, terms: pd.Index) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            dimensions, doc_freqs = np.unique(
                count_terms(batch["text"], terms)[0].values, return_counts=True
            )
            yield pa.record_batch({"dimension": dimensions, "documents": doc_freqs})

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "dimension long, documents long"
    )
    dimensions, doc_freqs = (
        column.to_numpy()
        for column in partial_counts.groupBy("dimension").sum("documents").toArrow()
    )
    doc_freqs = np.bincount(dimensions, doc_freqs, len(terms) + 1)
    return np.append(
        1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])), _OTHER_WORDS_WEIGHT
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 2048,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model from ``labels`` with the columns ``doc_id`` and ``toxic`` (0 or 1).

    The model is limited to ``max_examples`` labelled documents, sampled by hash, and ``max_terms`` terms. Document
    frequencies are computed over all of ``docs``. Null labels and labels with no matching document are ignored, an id
    with conflicting labels counts as toxic, and examples are deduplicated by id. A model without examples scores every
    text as 0.
    """
    texts = docs.select(document_id(), valid_utf8_text().alias("text"))
    valid_labels = labels.select(document_id(), F.col("toxic").cast("int")).where(
        "toxic in (0, 1)"
    )
    valid_labels = (
        valid_labels.join(texts, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = materialize(
        valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    )
    examples = materialize(
        top_n_per_group(
            texts.join(F.broadcast(sampled_labels), "doc_id"),
            ["doc_id"],
            [F.xxhash64("text")],
            1,
        )
    )
    terms = pd.Index(select_discriminative_terms(examples, max_terms))

    def vectorize(batch: pa.Array) -> list[pa.Array]:
        dimensions, counts = count_terms(batch, terms)
        return [dimensions.to_arrow(), dimensions.holding(counts).to_arrow()]

    term_counts = with_text_columns(
        examples, vectorize, "dimensions array<long>, counts array<long>"
    ).drop("text")
    idf = _inverse_document_frequencies(texts, terms)
    return ToxicityModel(
        terms, idf, term_counts.toArrow().sort_by("doc_id"), neighbours
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the columns ``score`` (0 to 1) and ``evidence`` (the three nearest examples) without a shuffle.

    Only ``text`` is read, in full, so identical texts get the same score and nulls in other columns pass through. A
    null or empty text is scored like any other text without a discriminative term. Empty input produces empty output.
    """
    broadcast_model = broadcast_object(docs.sparkSession, model)
    schema = "score double, evidence array<struct<example_id: long, cosine: double, toxic_share: double>>"
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.judge(texts), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that ``score_toxicity`` scores below ``threshold``, leaving all columns unchanged."""
    broadcast_model = broadcast_object(docs.sparkSession, model)
    return docs.where(
        batch_udf(lambda texts: broadcast_model.value.judge(texts)[0], "double")(
            valid_utf8_text()
        )
        < threshold
    )
