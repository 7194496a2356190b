"""Tests for secret scanning. All keys and passwords in this module are synthetic."""

import hashlib
import random
import re
import string
import uuid

import numpy as np
from pyspark.sql import functions as F

from ringwatch.execution import create_literal_df
from ringwatch.llm import queries
from ringwatch.llm.randomness_tests import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
)
from ringwatch.llm.secret_scan import compute_fdr_cutoffs, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, index_by_key, select_columns, collect_rows

SECRET_TYPES = ("assign", "access", "hex")
BENIGN_TOKENS = [
    "internationalizations",
    "AbstractSingletonProxyFactoryBean",
    "XMLHttpRequestUploadEvent",
    "static/images/internationalizations",
    "00000000-0000-0000-0000-00000000000a",
    "MAXIMUM_NUMBER_OF_RETRIES",
    "usr/local/share/documentation",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1",
    "12345678901234567890123",
    "-" * 30,
]


def find_reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    pattern_specs = (
        (assignment_pattern, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    )
    spans = [
        (match.start(), type_index, match.end())
        for type_index, (pattern, group, min_length) in enumerate(pattern_specs)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (SECRET_TYPES[type_index], start, end)
        for start, type_index, end in sorted(spans)
    ]


def key(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


def compute_p_values(spark, tokens):
    token_col = F.col("token")
    p_values_col = run_randomness_tests(token_col, infer_encoding(token_col)).alias("p")
    return collect_rows(
        create_literal_df(spark, zip(tokens), "token string")
        .select(p_values_col)
        .select("p.*")
    )


def test_pattern_matches_use_code_point_offsets(spark):
    rng = random.Random(15)
    parts = [
        "😀é",
        " ",
        "\n",
        "PassWord = ",
        "api_key':'",
        "token: ",
        "secret=",
        "ſecret=",
        "short",
        "AKIA",
        "0" * 12,
    ]
    parts += ["a1" * 16, "f" * 31, "X" * 11]
    texts = [*EDGE_CASE_TEXTS, *("".join(rng.choices(parts, k=12)) for _ in range(300))]
    texts += [
        "token: secret: abcdefghi",
        f"é {'0' * 32} " * 3_000 + prose(rng, 20_000) + " passwd=12345678",
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, texts[20])]
    scanned_rows = collect_rows(
        scan_secrets(
            with_conflicting_columns(
                make_documents_df(spark, rows), "secrets", "token", "value", "start"
            )
        )
    )
    assert len(scanned_rows) == len(rows)
    for row in scanned_rows:
        assert [
            tuple(span.values())
            for span in row["secrets"]
            if span["kind"] in SECRET_TYPES
        ] == find_reference_spans(row["text"])


def test_detects_random_keys_and_ignores_benign_tokens(spark):
    rng = random.Random(16)
    alphabets = [alphabet for alphabet, _ in ENCODINGS.values()] + [
        string.ascii_letters + string.digits + "-_"
    ]
    keys = [
        key(rng, alphabet, length)
        for alphabet in alphabets
        for length in (22, 40, 100)
        for _ in range(20)
    ]
    pattern_matched_tokens = [f"password={keys[-1]}", key(rng, "0123456789abcdef", 40)]
    tokens = [*keys, *BENIGN_TOKENS * 20, *pattern_matched_tokens]
    scanned_by_id = index_by_key(
        scan_secrets(
            make_documents_df(spark, enumerate(f"é {token} x" for token in tokens))
        ),
        "doc_id",
    )
    expected_spans = [
        {"kind": "random", "start": 2, "end": 2 + len(token)} for token in keys
    ]
    assert (
        np.mean(
            [
                span in scanned_by_id[i]["secrets"]
                for i, span in enumerate(expected_spans)
            ]
        )
        > 0.97
    )
    assert not any(
        span["kind"] == "random"
        for i in range(len(keys), len(tokens))
        for span in scanned_by_id[i]["secrets"]
    )


def test_detects_keys_with_plain_text_prefixes(spark):
    rng = random.Random(19)
    base36 = string.digits + string.ascii_lowercase
    key_factories = {
        "live_": lambda: key(rng, base36, 32),
        "key-": lambda: key(rng, base36[:16], 28),
        "id ": lambda: str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        "https://é.example/services/incoming/hooks/": lambda: key(
            rng, base36 + string.ascii_uppercase, 24
        ),
    }
    cases = [
        (prefix, make_key())
        for prefix, make_key in key_factories.items()
        for _ in range(100)
    ]
    texts = [f"{prefix}{secret} x" for prefix, secret in cases] + BENIGN_TOKENS * 40
    scanned_by_id = index_by_key(
        scan_secrets(make_documents_df(spark, enumerate(texts))), "doc_id"
    )
    detection_counts = dict.fromkeys(key_factories, 0)
    for i, (prefix, secret) in enumerate(cases):
        spans = [
            (span["start"] <= len(prefix), span["end"])
            for span in scanned_by_id[i]["secrets"]
        ]
        detection_counts[prefix] += spans == [(True, len(prefix + secret))]
    assert min(detection_counts.values()) >= 95, detection_counts
    assert not any(scanned_by_id[i]["secrets"] for i in range(len(cases), len(texts)))


def test_p_values_are_calibrated_on_random_keys(spark):
    rng = random.Random(17)
    p_values = compute_p_values(
        spark,
        [
            key(rng, alphabet, 120)
            for alphabet, _ in ENCODINGS.values()
            for _ in range(200)
        ],
    )
    for test_name in p_values[0]:
        assert 0.06 < np.mean([row[test_name] < 0.1 for row in p_values]) < 0.14


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = [
        "".join(sorted("0123456789abcdef" * 4)),
        "08192a3b4c5d6e7f" * 4,
        "77aa" * 16,
    ]
    ascending, alternating, low_entropy = compute_p_values(spark, tokens)
    assert ascending["symbols"] > 0.99 and ascending["serial"] < 1e-9
    assert alternating["kinds"] > 0.99 and alternating["runs"] < 1e-9
    assert low_entropy["runs"] > 0.5 and low_entropy["symbols"] < 1e-9


def test_fdr_cutoffs_depend_on_benign_token_ratio_per_length_bucket(spark):
    rng = random.Random(18)
    short_keys, long_keys = (
        [key(rng, "0123456789ABCDEF", length) for _ in range(50)]
        for length in (40, 100)
    )
    cutoffs = compute_fdr_cutoffs(
        make_documents_df(
            spark, enumerate([*short_keys, *["A" * 40] * 500, *long_keys, "A" * 100])
        )
    )
    assert cutoffs.keys() == {"hex/2", "hex/4"} and cutoffs["hex/2"] <= cutoffs["hex/4"]


def test_handles_empty_input(spark):
    assert scan_secrets(make_documents_df(spark, [])).collect() == []


def test_query_reports_all_reference_spans(spark, small_dir, built_ins_only):
    expected = []
    scanned_by_id = index_by_key(queries.secret_scan(spark, small_dir), "doc_id")
    for doc in read_table_rows(small_dir, "documents"):
        spans = [":".join(map(str, span)) for span in find_reference_spans(doc["text"])]
        counts = {
            f"n_{kind}": sum(span.startswith(kind) for span in spans)
            for kind in SECRET_TYPES
        }
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected.append({"doc_id": doc["doc_id"], **counts, "base_sha256": digest})
        assert set(spans) <= set(scanned_by_id[doc["doc_id"]]["spans"].split(","))
    assert_same_rows(select_columns(scanned_by_id.values(), *expected[0]), expected)
