"""Tests for PII redaction against reference regexes and hand-computed disclosure risk. All PII here is synthetic."""

import hashlib
import random
import re
from collections import Counter

from footfall.llm import plain_sql, queries
from footfall.llm.personal_data import sanitise
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_column,
    make_documents,
    preserves_extra_columns,
    make_documents_from_texts,
    make_edge_case_documents,
    run_documents_sql,
)
from tests.rows import read_rows


def extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character in "0123456789"]


def passes_luhn(match: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(match)[::-1])
        )
        % 10
        == 0
    )


WORD_PATTERN = r"[^\W\d_]+"
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def base_spans(text: str) -> list[dict]:
    return [
        {"kind": kind, "start": match.start(), "end": match.end()}
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_job_matches_reference_sql_and_regex_spans(spark, medium_tables):
    result_df = queries.personal_data_spans(spark, medium_tables)
    expected = run_documents_sql(medium_tables, plain_sql.PERSONAL_DATA_COUNTS)
    assert_same_rows(result_df.select(expected.column_names), expected)
    texts = {
        row["doc_id"]: row["text"] for row in read_rows(medium_tables, "documents")
    }
    doc_frequency = Counter(
        word
        for text in texts.values()
        for word in set(re.findall(WORD_PATTERN, text.lower()))
    )
    for row in result_df.collect():
        expected_spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in base_spans(texts[row.doc_id])
        )
        assert (
            row.spans.startswith(expected_spans)
            and row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
        text, term_spans = texts[row.doc_id], re.findall(r"term:(\d+):(\d+)", row.spans)
        redacted_words = {
            text[int(start) : int(end)].lower() for start, end in term_spans
        }
        text_without_emails = re.sub(PII_RULES["email"][0], " ", text).lower()
        single_doc_words = {
            word
            for word in re.findall(WORD_PATTERN, text_without_emails)
            if doc_frequency[word] == 1
        }
        assert (
            single_doc_words <= redacted_words if expected_spans else not redacted_words
        )
    assert result_df.where("spans like '%term%'").count() > 10


def test_adjacent_overlapping_and_invalid_matches(spark):
    parts = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        "-",
        "+",
        " ",
        "%",
        "😀",
        "é",
        "1.2.3.4",
        "256",
        "0",
        "007",
        "(",
    ]
    parts += [
        "+1 555 010 9999",
        "4111111111111111",
        "4111-1111-1111-1112",
        "+4222222222222",
        "99999999999",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(10))) for _ in range(3000)]
    result_df = sanitise(make_documents_from_texts(spark, texts), min_texts=10**6)
    assert collect_column(result_df, "spans") == list(map(base_spans, texts))
    for text, sanitised in zip(texts, collect_column(result_df, "sanitised")):
        redacted_offsets = {
            i for span in base_spans(text) for i in range(span["start"], span["end"])
        }
        assert re.sub(r"\[[A-Z]+\]", "", sanitised) == "".join(
            text[i] for i in range(len(text)) if i not in redacted_offsets
        )


def test_generalises_or_removes_quasi_identifiers(spark):
    # The address is in 3 of 40 documents, so IC = ln(40/3). "Zyx" and its generalised form occur only with the address.
    # "quorbel" does too, but "qu*" is common. "harbour" is in 6 documents: PMI = ln(40/6), which is IC / 1.37.
    identifying_texts = [
        f"{prefix} Zyx of Quorbel harbour: ann@mail.example"
        for prefix in ("Ask", "See", "😀")
    ]
    background_texts = [
        *(f"quiet harbour {'x' * n}" for n in range(3)),
        *["quite plain words of others"] * 32,
    ]
    docs = make_documents_from_texts(
        spark,
        [
            *identifying_texts,
            "Unique words with bob@mail.example",
            "Zeal of Ask",
            *background_texts,
        ],
    )

    result_df = sanitise(docs)
    assert collect_column(result_df, "sanitised")[2:6] == [
        "😀 [REMOVED] of qu* harbour: [EMAIL]",
        "Unique words with [EMAIL]",
        "Zeal of Ask",
        "quiet harbour ",
    ]
    spans = [tuple(span.values()) for span in collect_column(result_df, "spans")[2]]
    assert spans == [("email", 26, 42), ("term", 2, 5), ("term", 9, 16)]
    assert (
        collect_column(sanitise(docs, alpha=1.4), "sanitised")[0]
        == "Ask [REMOVED] of qu* [REMOVED]: [EMAIL]"
    )


def test_very_long_character_runs_and_email_lists(spark):
    addresses = " ".join(f"user{i}@mail.example" for i in range(5000))
    long_texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " 1",
        "a@" + "b." * 100_000 + "c",
        LONG_TEXT + " a@b.c",
    ]
    texts = [*long_texts, *(f"{addresses} {'!' * i}" for i in range(3))]
    spans = collect_column(sanitise(make_documents_from_texts(spark, texts)), "spans")
    assert list(map(len, spans)) == [0, 0, 0, 1, 1, 5000, 5000, 5000]
    assert spans[4] == [
        {"kind": "email", "start": len(LONG_TEXT) + 1, "end": len(LONG_TEXT) + 6}
    ]


def test_preserves_edge_case_rows_and_redacts_duplicates_consistently(spark):
    duplicates_df = make_documents(spark, [(None, "at 10.0.0.1")] * 2)
    result_df = sanitise(
        make_edge_case_documents(spark).unionByName(
            duplicates_df, allowMissingColumns=True
        )
    )
    expected = [text or "" for _, text, *_ in EDGE_CASE_ROWS] + ["at [IP]"] * 2
    assert sorted(collect_column(result_df, "sanitised")) == sorted(expected)
    assert preserves_extra_columns(result_df.where("size(spans) = 0"), "spans")


def test_empty_input(spark):
    assert sanitise(make_documents(spark, [])).collect() == []
