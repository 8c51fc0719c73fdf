"""Test secret scanning against Python regexes and reference statistical randomness tests.

All keys, tokens and passwords in this file are fake test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from kiosklens.llm import queries
from kiosklens.llm.randomness import ENCODINGS, randomness_tests
from kiosklens.llm.secret_scan import KINDS, find_secrets
from tests.llm import corpora
from tests.llm.corpora import to_sorted_tuples, documents

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
PATTERN_MATCH_DOCS = [
    (
        1,
        '😀 é PassWord\' : "made-up.1" api_key=short APIKEY:six666 token =\tnever-with-a-tab',
    ),
    (2, "token=token =hidden-by-the-short-match secret=secret=nested1"),
    (
        3,
        f"AKIA{'X' * 15} xAKIA{'X' * 16}x {'a' * 23} g{'0f' * 12}g to\N{KELVIN SIGN}en=kelvin1",
    ),
    (4, f"secret: {'c0ffee' * 5}AKIA{'1' * 30}"),
    (5, " ".join(f"token=madeup{i}" for i in range(3000))),
]
NON_RANDOM_TOKENS = [
    "AbstractSingletonProxyFactoryBeanPostProcessor",
    "usr/local/lib/python3/site-packages/setuptools_scm",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "10000000000000000000000",
    "Donaudampfschifffahrtsgesellschaft",
    "quarterly_report_2024_final_version_2",
]


def generate_random_keys() -> list[str]:
    rng = random.Random(8)
    encodings = ("upper_hex", "base32", "base36", "base62", "base64", "base64url")
    lengths = (24, 40, 64) * 20
    return [
        "".join(rng.choices(ENCODINGS[name], k=n))
        for name in encodings
        for n in lengths
    ]


def find_secret_spans_by_regex(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def compute_reference_p_values(token: str, alphabet: str) -> list[float]:
    n = len(token)
    base = len(alphabet)
    normal_sf = lambda z: NormalDist().cdf(-z)
    values = np.array([alphabet.index(char) for char in token]) - (base - 1) / 2
    chi_squared = sum(
        (token.count(char) - n / base) ** 2 / (n / base) for char in alphabet
    )
    variance = 2 / (9 * (base - 1))
    num_runs = 1 + np.count_nonzero(np.diff(values > 0))
    correlation = np.mean(values[1:] * values[:-1]) / np.var(np.arange(base))
    return [
        normal_sf(
            ((chi_squared / (base - 1)) ** (1 / 3) - (1 - variance)) / variance**0.5
        ),
        2 * normal_sf(abs(num_runs - (n + 1) / 2) / ((n - 1) / 4) ** 0.5),
        2 * normal_sf(abs(correlation) * (n - 1) ** 0.5),
    ]


@pytest.fixture(scope="module")
def runs(spark, sample_tables):
    def make_token_docs(tokens):
        return documents(
            spark, enumerate(f"é {token}." for token in tokens), clashing=False
        )

    tokens_df = spark.createDataFrame(
        zip(generate_random_keys() + NON_RANDOM_TOKENS[2:]), "text string"
    )
    return corpora.collect_results(
        spark,
        sample=lambda: queries.secret_findings(spark, sample_tables),
        battery=lambda: tokens_df.selectExpr(
            "text", f"{randomness_tests('text')} AS result"
        ),
        keys=lambda: find_secrets(make_token_docs(generate_random_keys())),
        mixed=lambda: find_secrets(
            make_token_docs(generate_random_keys() + NON_RANDOM_TOKENS * 50)
        ),
        odd=lambda: find_secrets(
            documents(spark, PATTERN_MATCH_DOCS + corpora.make_edge_case_documents())
        ),
        empty=lambda: find_secrets(documents(spark, [])),
    )


def test_sample_corpus_matches_regex_reference(runs, sample_tables):
    expected = []
    for doc_id, text in corpora.read_sample_documents(sample_tables):
        spans = find_secret_spans_by_regex(text)
        serialized_spans, kind_counts = ",".join(
            ":".join(map(str, s)) for s in spans
        ), Counter(s[0] for s in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append(
            (doc_id, *(kind_counts[kind] for kind in RULES), digest, serialized_spans)
        )
    assert to_sorted_tuples(row.values() for row in runs["sample"]) == to_sorted_tuples(
        expected
    )
    assert any(row["spans"] for row in runs["sample"])


def test_randomness_p_values_match_reference(runs):
    for row in runs["battery"]:
        expected_encoding = next(
            name
            for name, alphabet in ENCODINGS.items()
            if set(row["text"]) <= set(alphabet)
        )
        p_values = compute_reference_p_values(row["text"], ENCODINGS[expected_encoding])
        encoding, *actual = row["result"].values()
        assert encoding == expected_encoding
        assert actual == pytest.approx([*p_values, min(1, 3 * min(p_values))], abs=1e-6)


def test_detects_random_keys_but_not_structured_tokens(runs):
    keys = generate_random_keys()
    key_findings, mixed_findings = (
        {row["doc_id"]: row["secrets"] for row in runs[run] if row["secrets"]}
        for run in ("keys", "mixed")
    )
    assert max(mixed_findings) < len(keys)
    for doc_id, secrets in mixed_findings.items():
        assert secrets == [{"kind": "random", "start": 2, "end": 2 + len(keys[doc_id])}]
    assert len(key_findings) >= 0.99 * len(keys)
    assert len(keys) - len(mixed_findings) <= 0.05 * (
        len(runs["mixed"]) - len(mixed_findings)
    )


def test_detects_single_case_alphabetic_keys_but_not_long_words(spark):
    rng = random.Random(9)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in (ascii_lowercase, ascii_uppercase)
        for n in (20, 32, 64) * 30
    ]
    words = [
        "internationalization",
        "Donaudampfschifffahrtsgesellschaft",
        "anticonstitutionnellement",
        "DEFAULT_CONNECTION_TIMEOUT_SECONDS",
        "quick-brown-fox-jumps",
        "-" * 40,
    ]
    tokens = keys + words
    results = find_secrets(
        documents(spark, enumerate(tokens), clashing=False)
    ).collect()
    detected = {tokens[row["doc_id"]] for row in results if row["secrets"]}
    assert detected <= set(keys)
    assert len(detected) >= 0.97 * len(keys)


def test_edge_case_rows(runs):
    actual = [
        (row["doc_id"], [tuple(s.values()) for s in row["secrets"]])
        for row in runs["odd"]
    ]
    expected = [
        (doc_id, find_secret_spans_by_regex(text))
        for doc_id, text in PATTERN_MATCH_DOCS + corpora.make_edge_case_documents()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    assert [len(spans) for _, spans in expected[:5]] == [2, 1, 2, 4, 3000]


def test_empty_table(runs):
    assert runs["empty"] == []
