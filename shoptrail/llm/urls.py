"""URL filtering with allow/block rules, falling back to gradient-boosted trees if no rule matches.

Parsing, rules, features and trees are all column expressions, so classification is a single scan
with no shuffle or Python worker. Suffix rates are joined only when there are too many to inline.
"""

import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.boosting import GradientBoosting, Tree, log_odds
from shoptrail.operators.joins import lookup_join
from shoptrail.sources.workspace import stage

URL_SAMPLE_SIZE = 50_000
# Inline the rates as a map literal for up to this many suffixes; above that, use a lookup table.
MAX_INLINED_SUFFIXES = 256
# Pseudo-count that smooths each suffix's block rate towards the overall rate.
_SUFFIX_PRIOR = 20
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")
_RULE_MATCH_TYPE = "struct<rule: string, verdict: string>"


class Rule(NamedTuple):
    """A verdict, allow or block, for paths that start with ``path`` on a host or its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees over lexical features and the block rates of host and path suffixes.

    ``suffix_rates`` is one mapping per suffix kind, or a staged table ``(kind, suffix, rate)``.
    """

    trees: Sequence[Tree]
    suffix_rates: Mapping[str, Mapping[str, float]] | DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        sampled: int = URL_SAMPLE_SIZE,
        boosting: GradientBoosting = GradientBoosting(),
    ) -> "UrlModel":
        """Fit the model on the distinct, non-null ``(url, blocked)`` rows.

        Suffix rates use all rows, while the trees use a hash-based sample of at most ``sampled``
        rows. With no training data, every probability is 0.5, so the model blocks nothing.
        """
        label = F.col("blocked").cast("int").alias("label")
        train_df = _parse_urls(
            labelled_df.select("url", label).dropna().distinct(), "label"
        )
        count, block_rate = train_df.agg(
            F.count("*"), F.nvl(F.avg("label"), F.lit(0.5))
        ).first()
        model = cls((), _compute_suffix_block_rates(train_df, block_rate), block_rate)

        features = model.features()
        # Pre-filter by hash: with only a limit, every partition could send `sampled` rows.
        row_hash = F.xxhash64("url", "label")
        candidates_df = model.with_rates(
            train_df.filter(F.pmod(row_hash, count or 1) < sampled)
        )
        sample_df = candidates_df.orderBy(row_hash).limit(sampled)
        rows = np.array(sample_df.select("label", *features.values()).collect(), float)
        rows = rows.reshape(-1, 1 + len(features))
        return replace(model, trees=boosting.fit(rows[:, 1:], rows[:, 0]))

    def with_rates(self, parsed_df: DataFrame) -> DataFrame:
        """Join the suffix rates that `features` needs onto parsed URLs, unless they are inlined."""
        if isinstance(self.suffix_rates, DataFrame):
            for kind in _SUFFIX_COLUMNS:
                rates_df = self.suffix_rates.filter(F.col("kind") == kind).select(
                    "suffix", "rate"
                )
                parsed_df = lookup_join(
                    parsed_df, rates_df.toDF(kind, f"known_{kind}_rate"), [kind], "left"
                )
        return parsed_df

    def features(self) -> dict[str, Column]:
        """Return named feature expressions for parsed URLs. Unseen suffixes get the overall rate."""
        features = _lexical_features()
        for kind in _SUFFIX_COLUMNS:
            features[f"{kind}_rate"] = F.coalesce(
                self._known_rate(kind), F.lit(self.block_rate)
            )
        return {name: value.cast("double") for name, value in features.items()}

    def _known_rate(self, kind: str) -> Column:
        if isinstance(self.suffix_rates, DataFrame):
            return F.col(f"known_{kind}_rate")
        rates = {"": self.block_rate, **self.suffix_rates.get(kind, {})}
        return F.create_map(*map(F.lit, chain.from_iterable(rates.items())))[
            F.col(kind)
        ]


def apply_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``(page_id, url)`` row with its URL parts, matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. The longest matching rule takes precedence, with ties broken by input order. If no
    rule matches, ``rule`` and ``verdict`` are null.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is either allow or block")

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_struct = F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = F.coalesce(*map(match_rule, longest_first), F.lit(None))
    verdicts_df = _parse_urls(pages_df, "page_id").withColumn(
        "winner", best_match.cast(_RULE_MATCH_TYPE)
    )
    return verdicts_df.select("*", "winner.*").drop("winner")


def label_by_rules(pages_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the URLs that match a rule as ``(url, blocked)`` training examples for `UrlModel`."""
    matched_df = apply_rules(pages_df, rules).filter(F.isnotnull("rule"))
    return matched_df.select("url", (F.col("verdict") == "block").alias("blocked"))


def classify_urls(
    pages_df: DataFrame, rules: Sequence[Rule], model: UrlModel
) -> DataFrame:
    """Classify each ``(page_id, url)`` row as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score``, the predicted
    probability that the URL should be blocked. If no rule matches, a score above 0.5 blocks the
    URL. Null URLs are treated as empty, duplicate rows and null ids are kept, and other columns are
    ignored.
    """
    features = model.features()
    score = 1 / (1 + F.exp(-log_odds(model.trees, list(features))))
    verdict = F.coalesce(
        "verdict", F.when(F.col("score") > 0.5, "block").otherwise("allow")
    )
    verdicts_df = model.with_rates(apply_rules(pages_df, rules))
    scored_df = verdicts_df.withColumns(features).withColumn("score", score)
    return scored_df.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def _parse_urls(df: DataFrame, *keep_cols: str) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parts = {"url": url, "host": host, "path": path, "query": query}
    return df.select(
        *keep_cols, *(value.alias(name) for name, value in parts.items())
    ).withColumns(
        {
            "host_suffix": F.regexp_extract("host", r"\.([^.:]{1,63})(?::\d*)?$", 1),
            "path_suffix": F.lower(F.regexp_extract("path", r"(\.\w{1,8}|/)$", 1)),
        }
    )


def _compute_suffix_block_rates(
    train_df: DataFrame, block_rate: float
) -> dict[str, dict] | DataFrame:
    """Compute each suffix's smoothed block rate, collecting to the driver only if there are few."""
    rate = (F.sum("label") + _SUFFIX_PRIOR * block_rate) / (
        F.count("*") + _SUFFIX_PRIOR
    )
    rates_df = (
        train_df.unpivot("label", list(_SUFFIX_COLUMNS), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(rate.alias("rate"))
    )
    rows = rates_df.take(MAX_INLINED_SUFFIXES + 1)
    if len(rows) > MAX_INLINED_SUFFIXES:
        return stage(rates_df)
    rates = defaultdict(dict)
    for row in rows:
        rates[row.kind][row.suffix] = row.rate
    return dict(rates)


def _lexical_features() -> dict[str, Column]:
    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / F.greatest(F.length(column), F.lit(1))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "query_length": F.length("query"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "parameters": count_matches("query", r"[^&;]+"),
        "host_hyphens": count_matches("host", "-"),
        "url_digit_ratio": match_ratio("url", r"\d"),
        "host_digit_ratio": match_ratio("host", r"\d"),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "host_suffix_length": F.length("host_suffix"),
        "path_suffix_length": F.length("path_suffix"),
    }


def _entropy(column: str) -> Column:
    """Return the Shannon entropy in bits per character, or 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(column, character)) / F.length(column)
        return acc - probability * F.log2(probability)

    characters = F.array_distinct(F.array_remove(F.split(column, ""), ""))
    return F.aggregate(characters, F.lit(0.0), add_entropy_term)
