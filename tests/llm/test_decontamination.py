"""Tests for benchmark decontamination. All questions are synthetic."""

import re

import pytest
from pyspark.sql.functions import array_join, col

from pulsemart.llm import decontamination
from pulsemart.llm.decontamination import (
    MatchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from pulsemart.llm.queries import benchmark_leaks, table
from pulsemart.llm.templates import to_template, tokenize
from tests.llm.corpus import assert_columns_preserved, make_documents_df, generate_text

QUESTION_TEMPLATE = (
    "{} walks {} to the market and then {} meets {} there. If {} has walked {} already, "
    "how much further than {} has {} walked?"
)
WALK_QUESTION = QUESTION_TEMPLATE.format(
    "Anna", "3 km", "Anna", "Omar", "Omar", "5 km", "Anna", "Omar"
)
NUMBER_SERIES = "2 3 5 7 11 13 17 19 23 29 31 37 41 43"
SHORT_QUESTION = "Which planet lies nearest the sun?"

# Each case pairs a passage with its expected (item_id, changed_slots), or None if it is clean.
CASES = [
    (WALK_QUESTION, (0, 0)),
    (WALK_QUESTION.upper(), (0, 0)),
    (WALK_QUESTION.lower().replace(",", " -").replace(" to ", "\nto "), (0, 0)),
    (
        QUESTION_TEMPLATE.format(
            "Lea", "1,200 miles", "Lea", "Ted", "Ted", "two miles", "Lea", "Ted"
        ),
        (0, 5),
    ),
    (WALK_QUESTION.replace("there. If", "there. So let me ask you this. If"), (0, 0)),
    (" ".join(WALK_QUESTION.split()[:14]), (0, 0)),
    (NUMBER_SERIES, (1, 0)),
    (SHORT_QUESTION, (2, 0)),
    (
        QUESTION_TEMPLATE.format(
            "Lea", "4 km", "Kim", "Ted", "Bo", "9 miles", "Ida", "Max"
        ),
        None,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Lea", "4 km", "Lea", "Lea", "Lea", "4 km", "Lea", "Lea"
        ),
        None,
    ),
    (" ".join(WALK_QUESTION.split()[:10]), None),
    (NUMBER_SERIES.replace("1", "8"), None),
    ("Which planet lies nearest the moon?", None),
]


def contamination_results(spark):
    benchmark = make_documents_df(
        spark, [WALK_QUESTION, NUMBER_SERIES, SHORT_QUESTION]
    ).withColumnRenamed("doc_id", "item_id")
    texts = [
        f"{generate_text(i, 30)} {passage} {generate_text(-i, 30)}"
        for i, (passage, _) in enumerate(CASES)
    ]
    rows = sorted(flag_leaks(make_documents_df(spark, texts), benchmark).collect())
    return [
        (row.item_id, row.changed_slots) if row.contaminated else None for row in rows
    ]


def test_to_template_masks_names_numbers_and_units(spark):
    docs = make_documents_df(
        spark, ["The van of Zoë took 1,250.5 kg, $3 and Ten days; NATO's m"]
    )
    template = docs.select(array_join(to_template(tokenize(col("text"))), " ")).first()[
        0
    ]
    assert template == (
        "the van of <name> took <number> <unit> <unit> <number> and <number> <unit> nato s m"
    )


def test_flags_only_consistent_variants(spark):
    assert contamination_results(spark) == [expected for _, expected in CASES]


def test_flags_slot_heavy_items_with_substituted_values(spark):
    money_template = (
        "{} has ${}, {} has ${} and {} has ${}. How much do they have together?"
    )
    preamble = generate_text("preamble", 16)
    items = [
        money_template.format("Tom", 5, "Ann", 7, "Bob", 9),
        "What is 15% of $240?",
        "2, 4, 6, 8 and 10",
        SHORT_QUESTION,
        f"{preamble} 1 1 1 or 1 1 1 or 1 1 1",
    ]
    # Each case pairs a passage with its expected (item_id, matched_tokens, changed_slots),
    # or None if it is clean.
    cases = [
        (money_template.format("Lea", 11, "Kim", 2, "Ted", 30), (0, 19, 6)),
        ("What is 20% of $85?", (1, 7, 2)),
        ("2, 4, 6, 8 and 10", (2, 6, 0)),
        (SHORT_QUESTION.title(), (3, 6, 0)),
        (f"{preamble} 1 1 1 or 1 2 3 or 4 5 6", (4, 21, 0)),
        (money_template.format("Lea", 4, "Lea", 4, "Lea", 4), None),
        ("1, 3, 5, 7 and 9", None),
    ]
    benchmark = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    texts = [
        f"{generate_text(i, 30)} {passage} {generate_text(-i, 30)}"
        for i, (passage, _) in enumerate(cases)
    ]
    actual = [
        (
            (row.item_id, row.matched_tokens, row.changed_slots)
            if row.contaminated
            else None
        )
        for row in sorted(
            flag_leaks(make_documents_df(spark, texts), benchmark).collect()
        )
    ]
    assert actual == [expected for _, expected in cases]


@pytest.mark.usefixtures("crowded")
class TestWithLargeBenchmark:
    def test_saturated_prefilter_and_shuffle_joins_give_same_results(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(decontamination, "SIEVE_BLOCK_BITS", 1)
        assert contamination_results(spark) == [expected for _, expected in CASES]


def test_instruction_shared_by_items_and_documents_is_aligned_once(spark):
    instruction = generate_text("instruction", 20)
    items = [f"{instruction} task {generate_text(f'item {i}', 10)}" for i in range(50)]
    benchmark = make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")
    texts = [
        f"{generate_text(i, i % 9)} {instruction} end {generate_text(-i, 9)}"
        for i in range(200)
    ]
    docs = make_documents_df(spark, [*texts, items[7]])

    traces, matches = decontamination._search_leaks(docs, benchmark, MatchConfig())
    assert (traces.count(), matches.count()) == (201, 2 * 50)
    flagged_df = flag_leaks(docs, benchmark).select(
        "doc_id", "n_items", "item_id", "matched_tokens"
    )
    assert sorted(flagged_df.collect()) == [
        *((i, 50, 0, 20) for i in range(200)),
        (200, 50, 7, 31),
    ]
    pairs = find_leaks(docs, benchmark).select("doc.doc_id", "item_id").collect()
    assert sorted(pairs) == [
        (doc_id, item_id) for doc_id in range(201) for item_id in range(50)
    ]


def test_benchmark_leaks_match_substring_search(spark, small_data):
    def load_normalized_texts(table_name):
        rows = table(spark, small_data, table_name).collect()
        return {row[0]: " ".join(re.findall(r"\w+", row.text.upper())) for row in rows}

    items = load_normalized_texts("benchmark").values()
    expected = {
        i: any(item in text for item in items)
        for i, text in load_normalized_texts("documents").items()
    }
    assert any(expected.values())
    actual_df = benchmark_leaks(spark, small_data).select("doc_id", "contaminated")
    assert dict(actual_df.collect()) == expected


def test_handles_edge_case_rows(spark, odd_docs, odd_corpus, empty_corpus):
    flagged_df = flag_leaks(odd_docs, table(spark, odd_corpus, "benchmark"))
    added_cols = [
        "contaminated",
        "n_items",
        "item_id",
        "matched_tokens",
        "coverage",
        "changed_slots",
    ]
    assert_columns_preserved(flagged_df, odd_docs, added_cols)
    assert flagged_df.count() == odd_docs.count()
    leaks_df = flagged_df.where("contaminated").select("doc_id", *added_cols)
    assert leaks_df.collect() == [(15, True, 1, 5, 30, 1.0, 0)]
    filtered_df = drop_leaks(odd_docs, table(spark, empty_corpus, "benchmark"))
    assert filtered_df.collect() == odd_docs.collect()
