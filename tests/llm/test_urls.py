"""Tests for URL rules on hand-written cases and boosted trees on held-out URLs. All URLs are synthetic."""

import random

import numpy as np
import pytest

from shoptrail.llm import jobs
from shoptrail.llm.boosting import GradientBoosting, log_odds
from shoptrail.llm.urls import Rule, UrlModel, apply_rules, classify_urls
from shoptrail.sources.tables import create_literal_df
from tests.comparison import assert_rows, get_final_plan, to_tuples
from tests.llm import samples
from tests.llm.sql import run_sql

# Each case is (URL, expected host, expected path, longest matching rule).
CASES = [
    ("https://a.example.org/es/1?x=/#/", "a.example.org", "/es/1", "example.org/es/"),
    ("http://EXAMPLE.Org/en/12", "example.org", "/en/12", "example.org/en/1"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://counterexample.org/es/", "counterexample.org", "/es/", "org/"),
    ("http://org/", "org", "/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?next=/es/", "example.org", "", None),
    ("http://example.org#/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    (
        "x://\u00c9COLE.com/fr/\n?u=http://b.com/de/",
        "\u00c9cole.com",
        "/fr/\n",
        "com/fr/",
    ),
    ("://a.com/de/" + "x" * 100_000, "a.com", "/de/" + "x" * 100_000, "com/de/"),
    ("http://telecom/de/", "telecom", "/de/", None),
    ("file:///es/", "", "/es/", None),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_pages_df(spark, rows):
    return samples.table(spark, rows, "page_id long, url string")


def make_examples_df(spark, rows):
    return samples.table(spark, rows, "url string, blocked boolean")


@pytest.mark.parametrize(
    ("known", "otherwise"), [([], "allow"), ([("x://a/", True)], "block")]
)
def test_applies_longest_matching_rule_and_falls_back_to_model(spark, known, otherwise):
    verdicts = {rule.host + rule.path: rule.verdict for rule in jobs.URL_RULES} | {
        None: otherwise
    }
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    model = UrlModel.fit(make_examples_df(spark, known))
    classified_df = classify_urls(
        make_pages_df(spark, [(n, case[0]) for n, case in cases]), jobs.URL_RULES, model
    )
    assert_rows(
        classified_df.drop("score"),
        [(n, *case[1:], verdicts[case[3]]) for n, case in cases],
    )
    assert classify_urls(make_pages_df(spark, []), jobs.URL_RULES, model).count() == 0


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        apply_rules(make_pages_df(spark, []), [Rule("maybe", "org")])


def test_extracts_url_features(spark):
    model = UrlModel([0.0], {"host_suffix": {"bb": 0.9}}, 0.25)
    parsed_df = apply_rules(
        make_pages_df(spark, [(1, "x://a-11a.bb/c/d.HTML?e=1&f#g")]), []
    )
    features = (
        parsed_df.withColumns(model.features())
        .select(*model.features())
        .first()
        .asDict()
    )
    assert features.pop("url_entropy") > features.pop("host_entropy") == 2.25
    assert list(features.values()) == [
        29,
        8,
        9,
        5,
        2,
        2,
        2,
        1,
        3 / 29,
        0.25,
        2,
        5,
        0.9,
        0.25,
    ]


def test_model_detects_spam_in_held_out_urls(spark):
    rng = random.Random(13)

    def make_url(is_spam):
        host = rng.choice(samples.random_words(rng, 9))
        path = samples.random_words(rng, 2)
        suffix = "example"
        spam_type = rng.randrange(3) if is_spam else None
        host = f"{rng.getrandbits(48):x}" if spam_type == 0 else host
        query = "&".join(
            f"{word}=1"
            for word in samples.random_words(rng, 6 if spam_type == 1 else 1)
        )
        return f"https://{host}.{'invalid' if spam_type == 2 else suffix}/{'/'.join(path)}?{query}"

    rows = [(make_url(n % 3 == 0), n % 3 == 0) for n in range(1500)]
    model = UrlModel.fit(
        make_examples_df(spark, [*rows[:1000], (None, True), ("x", None)]), sampled=800
    )
    classified_df = classify_urls(
        make_pages_df(spark, [(n, rows[n][0]) for n in range(1000, 1500)]), [], model
    )
    is_correct = [
        (row.verdict == "block") == rows[row.page_id][1]
        for row in classified_df.collect()
    ]
    assert len(is_correct) == 500 and np.mean(is_correct) >= 0.98


@pytest.mark.parametrize(
    "address", ["x://{name}.s{suffix}/", "x://host/{name}.s{suffix}"]
)
def test_model_uses_all_labelled_suffixes_at_high_cardinality(spark, address):
    labels = {suffix: suffix % 2 == 0 for suffix in range(1000, 1600)}
    train_rows = [
        (address.format(name=name, suffix=n), labels[n])
        for n in labels
        for name in "ab"
    ]
    test_rows = [(n, address.format(name="c", suffix=n)) for n in labels]
    edge_cases = [(0, address.format(name="c", suffix=9999)), (1, None)]
    classified_df = classify_urls(
        make_pages_df(spark, test_rows + edge_cases),
        [],
        UrlModel.fit(make_examples_df(spark, train_rows)),
    )

    actual = classified_df.collect()
    assert len(actual) == len(test_rows + edge_cases) and all(
        0 < row.score < 1 for row in actual
    )
    assert {
        row.page_id: row.verdict == "block" for row in actual if row.page_id > 1
    } == labels


def test_gradient_boosting_learns_feature_interactions(spark):
    features = np.random.default_rng(14).random((2400, 2))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(float)
    trees = GradientBoosting().fit(features[:2000], labels[:2000])
    test_rows = np.column_stack([features, labels])[2000:].tolist()
    test_df = create_literal_df(spark, test_rows, "x double, y double, label double")
    logits, test_labels = np.array(
        test_df.select(log_odds(trees, ["x", "y"]), "label").collect()
    ).T
    assert ((logits > 0) == test_labels).mean() >= 0.96


def test_classifies_sample_pages_in_one_scan_without_python_udfs(spark, corpus_dir):
    classified_df = jobs.url_verdicts(spark, corpus_dir)
    actual = to_tuples(classified_df)
    expected = to_tuples(run_sql(jobs.URL_VERDICTS_SQL, corpus_dir))
    assert sorted((*row[:4], row[3] and row[4]) for row in actual) == sorted(expected)
    assert {verdict for _, _, _, rule, verdict, _ in actual if rule is None} == {
        "allow",
        "block",
    }
    plan = get_final_plan(classified_df)
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "RDD", "Exchange")
    )
