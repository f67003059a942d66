"""Tests for source mixing: repetition rates, Poisson copy counts and deterministic shuffling."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from pulsemart.llm import mixing
from pulsemart.llm.mixing import mix_sources, repetition_rates
from tests.llm.corpus import assert_columns_preserved


@pytest.fixture
def docs(spark):
    """Return 16,000 web documents, 3,000 book documents and 1,000 with a null source."""
    source = when(col("id") < 16_000, "web").when(col("id") < 19_000, "books")
    columns = (
        col("id").alias("doc_id"),
        lit("abcd").alias("text"),
        source.alias("source"),
    )
    return spark.range(20_000).select(*columns)


def test_rate_is_target_size_divided_by_source_size(docs):
    rates = repetition_rates(docs, {"web": 2, "books": 3, "absent": 5}, epochs=2)
    assert {row.source: (row.share, row.rate) for row in rates.collect()} == {
        "web": (0.4, pytest.approx(1)),
        "books": (0.6, pytest.approx(8)),
        None: (0, 0),
    }
    with pytest.raises(ValueError):
        repetition_rates(docs, {"web": -1})


def test_copy_counts_are_poisson_and_shares_match_targets(docs):
    rows = mix_sources(
        docs, repetition_rates(docs, {"web": 1, "books": 1}, 2, epochs=4)
    ).collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 20_000, "books": 20_000, None: 40_000}, rel=0.03
    )

    copy_counts = Counter(row.doc_id for row in rows)
    histogram = Counter(copy_counts[doc_id] for doc_id in range(16_000))
    for count in range(7):
        expected = 16_000 * math.exp(-1.25) * 1.25**count / math.factorial(count)
        assert abs(histogram[count] - expected) < 4 * math.sqrt(expected)
    variance = (
        sum((copy_counts[doc_id] - 40) ** 2 for doc_id in range(19_000, 20_000)) / 1000
    )
    assert variance == pytest.approx(40, rel=0.2)

    assert all(0 <= row.copy < row.n_copies == copy_counts[row.doc_id] for row in rows)
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert sum(row.source == "web" for row in rows[:2000]) == pytest.approx(
        500, rel=0.2
    )


@pytest.mark.usefixtures("crowded")
class TestWithBroadcastDisabled:
    def test_order_depends_on_seed_not_query_plan(self, docs, monkeypatch):
        docs = docs.where("doc_id % 100 = 0")
        rates = repetition_rates(docs, {}, 1, epochs=2, size=lit(1))
        baseline = mix_sources(docs, rates).collect()
        assert mix_sources(docs, rates, seed=1).collect() != baseline
        monkeypatch.setattr(mixing, "COPIES_PER_RUN", 4)
        assert mix_sources(docs.repartition(5), rates).collect() == baseline


def test_handles_edge_case_rows(odd_docs):
    rates = repetition_rates(odd_docs, {"src3": 0}, 1, epochs=60, size=lit(1))
    mixed_df = mix_sources(odd_docs, rates)
    assert_columns_preserved(
        mixed_df, odd_docs, ["rate", "n_copies", "copy", "shuffle_key"]
    )
    expected = {tuple(row[:4]) for row in odd_docs.collect() if row.source != "src3"}
    assert {tuple(row[:4]) for row in mixed_df.collect()} == expected
    assert mix_sources(odd_docs, repetition_rates(odd_docs, {})).collect() == []
