"""Tests for quality filtering: text statistics, individual rules and agreement with labels."""

import random
import re
from collections import Counter
from unicodedata import category

import pytest
from pyspark.sql.functions import avg, col

from pulsemart.llm.quality import RULES, Rule, assess_quality, filter_by_quality
from pulsemart.llm.queries import quality_report, table
from tests.llm.corpus import assert_columns_preserved, make_documents_df, generate_text

# Synthetic low-quality texts, keyed by the rule that should reject each one.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 9),
    "odd_word_length": " ".join(word * 9 for word in generate_text(1, 20).split()),
    "symbols": generate_text(2, 30).replace(" ", "# ", 5),
    "few_letters": " ".join(str(1000 + 37 * i) for i in range(30)),
    "shouting": generate_text(3, 30).upper(),
    "few_stop_words": " ".join(
        word for word in generate_text(4, 90).split() if len(word) > 3
    ),
    "stuttering": " ".join(
        f"{word} {word} {word}" for word in generate_text(5, 12).split()
    ),
    "repeated_passages": f"{generate_text(6, 10)} {generate_text(7, 20)} {generate_text(6, 10)}",
    "repeated_lines": "menu\n" * 4 + generate_text(8, 40),
    "bullet_list": "\n".join(f"- {generate_text(i, 10)}" for i in range(6)),
    "teasers": "\n".join(f"{generate_text(i, 10)}..." for i in range(6)),
}


def collect_quality_reports(spark, texts, **settings):
    return [
        row[0]
        for row in make_documents_df(spark, texts)
        .select(assess_quality(**settings))
        .collect()
    ]


def test_counts_match_hand_computed_values(spark):
    texts = [
        "a b c d e a b c d e f\n\n a\n a\n#*$ <b>",
        "x x x x x x",
        "😀\u00a0é\tz",
        None,
    ]
    metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert [
        tuple(report[name] for name in metrics)
        for report in collect_quality_reports(spark, texts)
    ] == [
        (15, 19, 5, 4, 1, 10),
        (6, 6, 0, 1, 0, 6),
        (2, 4, 0, 1, 0, 0),
        (0, 0, 0, 0, 0, 0),
    ]


def reference_counts(text):
    words = re.findall(r"\S+", text, re.ASCII)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    categories = [category(char) for char in "".join(words)]
    return {
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_non_letters": sum(
            char_category[0] not in "LM" for char_category in categories
        ),
        "n_capitals": categories.count("Lu"),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    words = ["a", "B", "É#", "e\u0301", "7%", "😀\u00a0z", "\x1c", "漢"]
    texts = [
        "".join(
            rng.choice(words[: 1 + i % len(words)]) + rng.choice(" \t\n\v\f\r")
            for _ in range(rng.randrange(60))
        )
        for i in range(400)
    ]
    for text, report in zip(texts, collect_quality_reports(spark, texts), strict=True):
        expected = reference_counts(text)
        assert {name: report[name] for name in expected} == expected


def test_each_rule_rejects_low_quality_text_and_accepts_prose(spark):
    assert list(LOW_QUALITY_TEXTS) == [rule.name for rule in RULES]
    clean_report, *low_quality_reports = collect_quality_reports(
        spark, [generate_text("clean", 200), *LOW_QUALITY_TEXTS.values()]
    )
    assert clean_report.kept and clean_report.broken_rules == []
    for name, report in zip(LOW_QUALITY_TEXTS, low_quality_reports, strict=True):
        assert name in report.broken_rules and not report.kept


def test_custom_rules_use_inclusive_bounds(spark):
    rules = [Rule("two_or_three", "n_words", low=2, high=3)]
    reports = collect_quality_reports(
        spark, ["a", "a b", "a b c", "a b c d"], rules=rules
    )
    assert [report.kept for report in reports] == [False, True, True, False]
    assert collect_quality_reports(spark, [None], rules=[])[0].kept
    with pytest.raises(ValueError, match="n_wrods"):
        assess_quality(rules=[Rule("typo", "n_wrods")])


def test_filters_edge_case_rows_without_shuffle_or_python_udf(odd_docs, capsys):
    filtered_df = filter_by_quality(odd_docs)
    assert_columns_preserved(filtered_df, odd_docs, [])
    assert [row.doc_id for row in filtered_df.collect()] == [
        1,
        1,
        2,
        3,
        4,
        4,
        None,
        None,
        15,
        -(2**62),
    ]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan


def test_filter_decisions_agree_with_labels(spark, small_data):
    labelled_df = quality_report(spark, small_data).join(
        table(spark, small_data, "labels"), "doc_id"
    )
    pass_rate = avg(col("kept").cast("int"))
    rate_by_label = dict(
        labelled_df.where("NOT base_failed").groupBy("quality").agg(pass_rate).collect()
    )
    assert rate_by_label[1] > 0.99 and rate_by_label[0] < 0.05
