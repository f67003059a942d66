"""Classify URLs by allow/block rules, falling back to gradient-boosted trees on lexical features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    get,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from pulsemart.llm.rows import (
    let,
    alias_columns,
    prefix_columns,
    restore_columns,
    sanitize_text,
)
from pulsemart.session import materialize_as_table

ALLOW = "allow"
BLOCK = "block"

# Captures the host, path and query.
_PARTS = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Suffixes to target-encode, each mapped to its source column and extraction pattern.
_SUFFIXES = {
    "top_domain": ("host", r"\.([^.]*+)\z"),
    "domain": ("host", r"(?:\A|\.)([^.]*+\.[^.]*+)\z"),
    "extension": ("path", r"\.([^./]*+)\z"),
}

# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_EXAMPLES = 20


@dataclass(frozen=True)
class UrlRule:
    """Rule that allows or blocks URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Check whether the rule matches a URL."""
        host_matches = (host == self.host) | host.endswith(f".{self.host}")
        return host_matches & path.startswith(self.path)


def url_parts() -> dict[str, Column]:
    """Return ``url`` and its parsed ``host``, ``path`` and ``query``. Parsing requires "://"."""
    url = sanitize_text("url")
    host, path, query = (regexp_extract(url, _PARTS, group) for group in (1, 2, 3))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"url": url, "host": host, "path": path, "query": query}


def lexical_features() -> dict[str, Column]:
    """Build lexical features from the ``url_parts`` columns."""
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "digit_ratio": _match_ratio(url, "[0-9]"),
        "host_digit_ratio": _match_ratio(host, "[0-9]"),
        "host_hyphens": _count_matches(host, "-"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": _count_matches(query, "[^&]+"),
        "n_escapes": _count_matches(url, "%"),
    }


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _match_ratio(text: Column, pattern: str) -> Column:
    return zeroifnull(try_divide(_count_matches(text, pattern), length(text)))


def _entropy(text: Column) -> Column:
    """Compute a text's Shannon entropy in bits from the run lengths of its sorted characters."""

    def compute_entropy(chars: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            return acc - count / size(chars) * log2(count / size(chars))

        def get_run_end(char: Column, i: Column) -> Column:
            return when(~char.eqNullSafe(get(chars, i + 1)), i + 1)

        def get_run_lengths(ends: Column) -> Column:
            return transform(ends, lambda end, i: end - zeroifnull(get(ends, i - 1)))

        char_counts = let(array_compact(transform(chars, get_run_end)), get_run_lengths)
        return aggregate(char_counts, lit(0.0), add_term)

    return let(sort_array(regexp_extract_all(text, lit("(?s)."), 0)), compute_entropy)


def _suffix_hash(name: str) -> Column:
    return xxhash64(regexp_extract(*_SUFFIXES[name], 1))


@dataclass(frozen=True)
class UrlClassifier:
    """Gradient-boosted tree classifier with per-suffix label statistics from its training set."""

    blocked_share: float
    records: dict[str, DataFrame]
    trees: GBTClassificationModel | None = None

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_urls: int = 50_000,
        n_trees: int = 15,
        depth: int = 4,
    ) -> "UrlClassifier":
        """Train on rows with a ``url`` and a boolean ``blocked`` label.

        Samples up to ``max_urls`` distinct URLs by hash, which also bounds the size of the broadcast
        suffix statistics. Rows with nulls are dropped, and conflicting labels resolve to blocked.
        With only one class, every URL gets that label as its score. With no labels, the score is 0.
        """
        sample_df = materialize_as_table(
            labelled_df.select("url", "blocked")
            .dropna()
            .groupBy("url")
            .agg(F.max(col("blocked").cast("double")).alias("label"))
            .orderBy(xxhash64("url"))
            .limit(max_urls)
            .select("label", *alias_columns(url_parts()))
        )
        block_rate = sample_df.agg(avg("label")).first()[0] or 0.0
        counts = struct(F.count("*").alias("urls"), F.sum("label").alias("blocked"))
        suffix_stats = {
            name: sample_df.groupBy(_suffix_hash(name).alias(name)).agg(
                counts.alias(f"{name}_record")
            )
            for name in _SUFFIXES
        }
        baseline = cls(block_rate, suffix_stats)
        if block_rate in (0, 1):
            return baseline
        train_df = baseline._with_features(sample_df, own_label=col("label"))
        estimator = GBTClassifier(maxIter=n_trees, maxDepth=depth, stepSize=0.3, seed=0)
        model = estimator.fit(
            materialize_as_table(train_df.select("label", "features"))
        )
        return cls(block_rate, suffix_stats, model)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's output columns and a ``block_score`` probability to ``url_parts`` rows."""
        if self.trees is None:
            return df.withColumn("block_score", lit(self.blocked_share))
        scored_df = self.trees.transform(self._with_features(df))
        return scored_df.withColumn("block_score", vector_to_array("probability")[1])

    def _with_features(
        self, df: DataFrame, own_label: Column | None = None
    ) -> DataFrame:
        """Add ``features``. Given ``own_label``, use leave-one-out encoding to avoid target leakage."""
        features = list(lexical_features().values())
        for name, stats_df in self.records.items():
            df = df.withColumn(name, _suffix_hash(name)).join(
                broadcast(stats_df), name, "left"
            )
            n_urls, n_blocked = (
                zeroifnull(f"{name}_record.{field}") for field in ("urls", "blocked")
            )
            if own_label is not None:
                n_urls = n_urls - 1
                n_blocked = n_blocked - own_label
            smoothed_rate = (n_blocked + _PRIOR_EXAMPLES * self.blocked_share) / (
                n_urls + _PRIOR_EXAMPLES
            )
            # Round coarsely so the trees cannot infer a label from its leave-one-out difference.
            features += [F.round(smoothed_rate, 1), F.round(log1p(n_urls))]
        vector = array_to_vector(
            array(*(feature.cast("double") for feature in features))
        )
        return df.withColumn("features", vector)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each page's URL.

    The longest matching rule applies, and block rules win ties. If none matches, ``rule`` is null
    and URLs scoring at least ``threshold`` are blocked. Columns of the same name are replaced.

    Null URLs are treated as empty, and any URL without "://" has an empty host and path. Rows are
    classified independently, without truncation or a shuffle. Empty input produces empty output.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
    )
    matches = (
        when(rule.fits(host, path), lit([str(rule), rule.verdict]))
        for rule in sorted_rules
    )
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    model_verdict = when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return restore_columns(
        classifier.score(prefix_columns(pages_df, **url_parts())),
        host=host,
        path=path,
        rule=best_match[0],
        verdict=coalesce(best_match[1], model_verdict),
        block_score=col("block_score"),
    )
