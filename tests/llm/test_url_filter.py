"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from ringwatch.execution import run_concurrently, create_literal_df
from ringwatch.llm import queries, sql
from ringwatch.llm.url_examples import build_seed_labels
from ringwatch.llm.url_filter import UrlRule, filter_urls, train_url_model
from tests.llm.corpus import run_sql, with_conflicting_columns, word
from tests.support import assert_same_rows, select_columns, collect_rows

URL_CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("casino.example.net/x", "", "", None, "allow"),
    ("http://NET/", "net", "/", "net/", "block"),
    ("http://shop.example.net", "shop.example.net", "", None, "allow"),
    ("http://planet/en/", "planet", "/en/", None, "allow"),
    (
        "https://Casino.Example.NET/en/a?b=/c#d",
        "casino.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("https://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    (
        "https://É.example.com/de/\nü",
        "É.example.com",
        "/de/\nü",
        "example.com/de/",
        "block",
    ),
    ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("x://a.org?u=http://b.net/", "a.org", "", None, "allow"),
    ("://a.org/fr/" + "x" * 50_000, "a.org", "/fr/" + "x" * 50_000, "org/fr/", "allow"),
    (
        "https://bestcasino24.example.com/en/1",
        "bestcasino24.example.com",
        "/en/1",
        None,
        "block",
    ),
    (
        "https://news.example.com/jackpots/7",
        "news.example.com",
        "/jackpots/7",
        None,
        "block",
    ),
]


def make_pages_df(spark, urls):
    return create_literal_df(spark, enumerate(urls), "page_id bigint, url string")


def test_rules_take_precedence_and_model_classifies_unseen_urls(spark):
    rng = random.Random(14)
    labelled_urls = [(None, 1), ("no host", 1), ("http://a.example.com/", None)]
    for i in range(900):
        host = f"{word(rng)}{'casino' * (i % 6 == 0)}{word(rng)}.example.{rng.choice(['com', 'net', 'org'])}"
        labelled_urls.append(
            (
                f"https://{host}/{'jackpot' if i % 6 == 1 else word(rng)}/{i}",
                int(i % 6 < 2),
            )
        )
    model = train_url_model(
        create_literal_df(spark, labelled_urls * 2, "url string, label int")
    )
    pages_df = with_conflicting_columns(
        make_pages_df(spark, [case[0] for case in URL_CASES]), "host", "rule", "_grams"
    )
    classified_df = filter_urls(pages_df, model, queries.URL_RULES)
    assert (
        classified_df.orderBy("page_id")
        .select("url", "host", "path", "rule", "verdict")
        .collect()
        == URL_CASES
    )
    expected = run_sql(sql.URL_RULE_MATCHES, pages=pages_df.select("page_id", "url"))
    assert_same_rows(classified_df.select("page_id", "host", "path", "rule"), expected)
    assert classified_df.first()["_grams"] == "extra"


def test_seed_labels_generalise_to_unseen_domains(spark):
    labels_df = build_seed_labels(spark).withColumn(
        "fold", F.crc32(F.regexp_extract("url", r"([^./]+)\.example", 1)) % 5
    )

    def evaluate_fold(fold):
        model = train_url_model(labels_df.where(F.col("fold") != fold))
        return (
            filter_urls(labels_df.where(F.col("fold") == fold), model)
            .select("label", "verdict")
            .collect()
        )

    confusion_matrix = Counter(
        map(
            tuple,
            sum(
                run_concurrently(
                    spark, *(partial(evaluate_fold, fold) for fold in range(5))
                ),
                [],
            ),
        )
    )
    true_positives = confusion_matrix[1, "block"]
    assert (
        true_positives / (true_positives + confusion_matrix[0, "block"]) > 0.9
        and true_positives / (true_positives + confusion_matrix[1, "allow"]) > 0.55
    ), confusion_matrix


def test_query_uses_url_labels_table_and_matches_reference_ngram_scores(
    spark, tmp_path
):
    labels_df = create_literal_df(
        spark,
        [("x://bad.example/x/é", 1), ("x://good.example/y", 0)],
        "url string, label int",
    )
    labels_df.write.parquet(str(tmp_path / "url_labels.parquet"))
    make_pages_df(
        spark, ["http://BAD.bad.example/y"] * 2 + ["x://good/x/é?bad"]
    ).write.parquet(str(tmp_path / "pages.parquet"))
    model = train_url_model(labels_df)
    weights = dict(zip(model.features.tolist(), model.weights, strict=True))
    for row in queries.url_verdicts(spark, str(tmp_path)).collect():
        chars_by_part = {part: list(f"^{row[part]}$") for part in ("host", "path")}
        ngrams = [
            (part, chars[i : i + n])
            for part, chars in chars_by_part.items()
            for i in range(len(chars))
            for n in (3, 4, 5)
        ]
        hashes = (
            create_literal_df(spark, ngrams, "part string, gram array<string>")
            .selectExpr("hash(*)")
            .collect()
        )
        margin = model.bias + sum(weights.get(feature, 0) for (feature,) in set(hashes))
        assert margin != model.bias and row.block_probability == pytest.approx(
            1 / (1 + math.exp(-margin))
        )


def test_first_rule_wins_length_tie_for_every_duplicate_url(spark):
    rules = [UrlRule("allow", "org", "/ab"), UrlRule("block", "a.org", "/")]
    model = train_url_model(create_literal_df(spark, [], "url string, label int"))
    for ordered_rules in (rules, rules[::-1]):
        classified_df = filter_urls(
            make_pages_df(spark, ["http://a.org/ab"] * 2), model, ordered_rules
        )
        assert (
            classified_df.select("rule", "verdict").collect()
            == [(ordered_rules[0].name, ordered_rules[0].verdict)] * 2
        )


def test_query_applies_rules_and_blocks_abusive_hosts(spark, small_dir):
    classified_rows = collect_rows(queries.url_verdicts(spark, small_dir))
    assert_same_rows(
        select_columns(classified_rows, "page_id", "host", "path", "rule"),
        run_sql(sql.URL_RULE_MATCHES, pages=small_dir),
    )
    unmatched_rows = [row for row in classified_rows if row["rule"] is None]
    assert {row["verdict"] for row in unmatched_rows} == {"allow", "block"}
    assert all(
        "-" in row["host"] for row in unmatched_rows if row["verdict"] == "block"
    )


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    assert (
        queries.build_url_report(
            make_pages_df(spark, []),
            create_literal_df(spark, [], "url string, label int"),
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("maybe", "net")
