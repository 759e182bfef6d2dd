"""Detect and redact PII, along with terms that could re-identify it after masking. Uses only built-in Spark functions.

The protected entities are email addresses, IP addresses, card numbers and phone numbers. An entity c has information
content IC(c) = -log P(c), of which a term t discloses PMI(c; t) = log(P(c | t) / P(c)). Probabilities are estimated
from document frequencies over the whole corpus. A document that mentions c may keep t only if
PMI(c; t) < IC(c) / alpha. Otherwise t is generalised, or removed if its generalised form also discloses too much.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.frames import (
    restore_columns,
    alias_columns_by_position,
    valid_utf8_text,
)
from footfall.operators.rows import evaluate_once, top_n_per_group
from footfall.sources.scratch import materialize

REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD_PATTERN = r"[\p{L}\p{M}]++"
# Floating-point tolerance, so a term exactly on the threshold is still flagged.
_EPSILON = 1e-9


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return F.forall(
        F.split(match, r"\."),
        lambda octet: F.ifnull(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(match: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    terms = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(match)).between(13, 19), checksum % 10 == 0
    ).otherwise(False)


class PiiType(NamedTuple):
    name: str
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds don't change the matches; they keep time linear and stack depth constant on long runs.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: match.isNotNull(),
    ),
    PiiType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)


def first_letters(word: Column) -> Column:
    """Generalise a word to its first two letters."""
    return F.concat(F.substring(word, 1, 2), F.lit("*"))


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _mentions_entity(text: Column) -> Column:
    has_pii = F.array_contains(
        F.array(
            *(
                F.exists(_extract_matches(text, kind.pattern), kind.is_valid)
                for kind in PII_TYPES
            )
        ),
        True,
    )
    return F.when(text.rlike("[0-9@]"), has_pii).otherwise(False)


def _find_match_spans(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return one row per regex match: ``digest``, ``kind``, ``value``, and ``start`` and ``end`` in code points.

    The end offset is the running total of match lengths and the gaps that precede them.
    """

    def zip_gaps_with_matches(kind: str, pattern: str) -> Column:
        gap_lengths = F.transform(F.split("text", pattern), lambda gap: F.length(gap))
        pairs = F.arrays_zip(
            gap_lengths.alias("gap"), _extract_matches("text", pattern).alias("value")
        )
        return F.struct(F.lit(kind).alias("kind"), pairs.alias("pairs"))

    end = F.sum(F.col("col.gap") + F.length("col.value")).over(
        Window.partitionBy("digest", "kind").orderBy("pos")
    )
    return (
        texts.select(
            "digest",
            F.inline(
                F.array(*(zip_gaps_with_matches(*entry) for entry in patterns.items()))
            ),
        )
        .select("digest", "kind", F.posexplode("pairs"))
        .where("col.value is not null")
        .select("digest", "kind", "col.value", end.alias("end"))
        .withColumn("start", F.col("end") - F.length("value"))
    )


def _extract_terms(generalise: Callable[[Column], Column]) -> Column:
    """Return the distinct lowercase words in ``text`` together with their generalised forms."""
    words = F.array_distinct(
        F.transform(_extract_matches("text", _WORD_PATTERN), lambda word: F.lower(word))
    )
    return F.transform(
        F.array(words),
        lambda terms: F.array_union(terms, F.transform(terms, generalise)),
    )[0]


def _find_disclosing_terms(
    corpus: DataFrame,
    texts: DataFrame,
    entities: DataFrame,
    terms: Column,
    alpha: float,
    min_texts: int,
) -> DataFrame:
    """Return the (``digest``, ``term``) pairs that reach the disclosure threshold for an entity in that text."""
    mentions = entities.select(
        "digest", F.xxhash64("kind", "value").alias("entity")
    ).distinct()
    mentions = materialize(mentions.join(texts.select("digest", "copies"), "digest"))

    # Entities that occur in exactly the same texts (e.g. in one address list) have identical statistics.
    # Keep one representative per group to avoid a cross product of such a text's entities and words.
    text_set_hash = F.bit_xor(F.xxhash64("digest")).alias("texts")
    representative_entities = materialize(
        mentions.groupBy("entity")
        .agg(text_set_hash, F.count("*").alias("n"), F.sum("copies").alias("documents"))
        .where(F.col("n") >= min_texts)
        .groupBy("texts")
        .agg(F.min("entity").alias("entity"), F.min("documents").alias("with_entity"))
    )
    entity_terms = materialize(
        mentions.join(representative_entities, "entity")
        .join(texts.select("digest", "text"), "digest")
        .select(
            "digest",
            "copies",
            "entity",
            "with_entity",
            F.explode_outer(terms).alias("term"),
        )
    )
    cooccurrences = materialize(
        entity_terms.groupBy("entity", "with_entity", "term")
        .agg(F.sum("copies").alias("with_both"), F.count("*").alias("n"))
        .where(F.col("n") >= min_texts)
    )
    doc_freqs = (
        corpus.select(F.explode_outer(terms).alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )

    information_content = -F.log(F.col("with_entity") / max(corpus.count(), 1))
    pmi = F.log(F.col("with_both") / F.col("with_term")) + information_content
    disclosing = cooccurrences.join(materialize(doc_freqs), "term").where(
        pmi >= information_content / alpha - _EPSILON
    )
    disclosing = materialize(disclosing.where(pmi > _EPSILON).select("entity", "term"))
    return (
        entity_terms.join(disclosing, ["entity", "term"])
        .select("digest", "term")
        .distinct()
    )


def _find_term_spans(
    texts: DataFrame,
    disclosing_terms: DataFrame,
    generalise: Callable[[Column], Column],
) -> DataFrame:
    """Return the span and ``replacement`` for every occurrence of a disclosing term."""
    redactions = disclosing_terms.select(
        "digest",
        F.col("term").alias("general"),
        F.lit(REDACTION_PLACEHOLDER).alias("removed"),
    )
    replacements = (
        disclosing_terms.withColumn("general", generalise(F.col("term")))
        .join(redactions, ["digest", "general"], "left")
        .select(
            "digest",
            "term",
            F.coalesce("removed", "general", F.lit(REDACTION_PLACEHOLDER)).alias(
                "replacement"
            ),
        )
    )
    word_spans = _find_match_spans(
        texts.join(disclosing_terms.select("digest").distinct(), "digest"),
        {"term": _WORD_PATTERN},
    )
    return (
        word_spans.withColumn("term", F.lower("value"))
        .join(replacements, ["digest", "term"])
        .drop("term")
    )


def _redact_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the ``spans`` and redacted text for each ``digest``. Nested spans get no separate replacement."""
    kind_order = F.array_position(
        F.lit([*(kind.name for kind in PII_TYPES), "term"]), F.col("kind")
    ).alias("order")
    span_window = Window.partitionBy("digest").orderBy(
        "start", F.desc("end"), kind_order
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    extends_coverage = F.col("end") > F.col("covered")
    edits_by_text = (
        spans.withColumn("covered", F.zeroifnull(F.max("end").over(preceding_window)))
        .where(extends_coverage | (F.col("kind") != "term"))
        .groupBy("digest")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(kind_order, F.struct("kind", "start", "end").alias("span"))
                )
            ).alias("all"),
            F.sort_array(
                F.collect_list(
                    F.when(
                        extends_coverage, F.struct("start", "covered", "replacement")
                    )
                )
            ).alias("edits"),
            F.max("end").alias("last"),
        )
    )

    def slice_text(start: Column, end: Column) -> Column:
        length = F.greatest(end - start, F.lit(0)).cast("int")
        return F.array_join(F.slice("characters", (start + 1).cast("int"), length), "")

    segments = F.transform(
        "edits",
        lambda edit: F.concat(
            slice_text(edit["covered"], edit["start"]), edit["replacement"]
        ),
    )
    sanitised = F.concat(
        F.array_join(segments, ""), slice_text(F.col("last"), F.size("characters"))
    )
    with_characters = evaluate_once(
        texts.join(edits_by_text, "digest"), "characters", F.split("text", "")
    )
    return with_characters.select(
        "digest", F.col("all.span").alias("spans"), sanitised.alias("sanitised")
    )


def sanitise(
    docs: DataFrame,
    *,
    alpha: float = 1.1,
    min_texts: int = 2,
    generalise: Callable[[Column], Column] = first_letters,
) -> DataFrame:
    """Add ``spans`` and ``sanitised`` text columns, replacing any existing columns with those names.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted by kind (email, ip,
    card, phone, then ``term`` for disclosing words) and then by start. Entities are masked with their kind, e.g.
    ``[EMAIL]``. With ``alpha=1``, only words that never occur without the entity are redacted; higher values redact
    more. A word is associated with an entity only if they co-occur in at least ``min_texts`` distinct texts; with
    ``min_texts=1``, words unique to one text are also redacted. ``generalise`` maps a word to a broader term, or to
    null if there is none.

    Documents without entities have no spans, keep their text and are not shuffled. Null text is treated as empty, long
    texts are not truncated, and duplicate texts are processed once and share the result. Only ``text`` is read, so
    nulls in other columns and duplicate rows pass through. Empty input gives empty output.
    """
    if alpha < 1:
        raise ValueError(f"alpha must be at least 1, not {alpha}")
    corpus = docs.select(
        *alias_columns_by_position(docs), valid_utf8_text().alias("text")
    )
    text = F.col("text")
    pii_docs = materialize(
        corpus.where(_mentions_entity(text)).withColumn(
            "digest", F.unhex(F.sha2(text, 256))
        )
    )
    distinct_texts = top_n_per_group(
        pii_docs.select("digest", "text"), ["digest"], [F.octet_length("text")], 1
    )
    texts = materialize(
        distinct_texts.join(
            pii_docs.groupBy("digest").agg(F.count("*").alias("copies")), "digest"
        )
    )

    is_valid = F.coalesce(
        *(
            F.when(F.col("kind") == kind.name, kind.is_valid(F.col("value")))
            for kind in PII_TYPES
        )
    )
    placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
    matches = _find_match_spans(texts, {kind.name: kind.pattern for kind in PII_TYPES})
    entities = materialize(
        matches.where(is_valid).withColumn("replacement", placeholder)
    )
    disclosing_terms = materialize(
        _find_disclosing_terms(
            corpus, texts, entities, _extract_terms(generalise), alpha, min_texts
        )
    )
    redacted = materialize(
        _redact_spans(
            texts,
            entities.unionByName(_find_term_spans(texts, disclosing_terms, generalise)),
        )
    )

    empty_spans = F.array().cast(redacted.schema["spans"].dataType)
    clean_docs = corpus.where(~_mentions_entity(text)).withColumns(
        {"spans": empty_spans, "sanitised": text}
    )
    return restore_columns(
        clean_docs.unionByName(pii_docs.join(redacted, "digest").drop("digest")),
        docs,
        "spans",
        "sanitised",
    )
