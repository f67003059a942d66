"""Test text deduplication against reference implementations and the long-passage guarantee."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from pulsemart.llm import repeats
from pulsemart.llm.queries import table, texts_without_repeats
from pulsemart.llm.repeats import RepeatConfig, remove_repeats
from pulsemart.operators import skew
from tests.llm.corpus import (
    LONG_TEXT,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)


def collect_cleaned_texts(spark, texts, *args):
    rows = sorted(
        remove_repeats(make_documents_df(spark, texts).repartition(3), *args).collect()
    )
    for text, row in zip(texts, rows, strict=True):
        assert_cuts_match_offsets(text, row)
    return [row.text for row in rows]


def assert_cuts_match_offsets(original, row):
    text = original
    for span in reversed(row.removed):
        text = text[: span.start] + text[span.end :]
    assert (row.text, row.n_removed_chars) == (text, len(original) - len(text))


@pytest.mark.parametrize(
    ("units", "floor"),
    [(RepeatConfig(min_words=3, passage_words=None), 3), (RepeatConfig(), 1)],
)
def test_line_deduplication_matches_sequential_reference(spark, units, floor):
    rng = random.Random(0)
    pool = [f"😀 {generate_text(i, rng.randrange(5))}".strip() for i in range(60)]
    texts = ["\n".join(rng.choices(pool, k=rng.randrange(3, 8))) for _ in range(80)]
    seen, expected = set(), []
    for text in texts:
        expected.append([])
        for line in text.split("\n"):
            if line not in seen or len(line.split()) < floor:
                expected[-1].append(line)
            seen.add(line)
    actual = collect_cleaned_texts(spark, texts, units)
    assert [text.splitlines() for text in actual] == expected


def test_removes_short_duplicates_and_records_span_kinds(spark, tmp_path):
    passage = generate_text("passage", 60)
    texts = [
        f"Read on\n{passage}",
        f"{passage}\nRead on\nown words",
        "Good\nday",
        "good day!",
    ]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(texts_without_repeats(spark, str(tmp_path)).collect())
    assert [
        (row.text, row.has_repeats, [span.kind for span in row.removed]) for row in rows
    ] == [
        (texts[0], False, []),
        ("own words", True, ["passage", "line"]),
        (texts[2], False, []),
        ("", True, ["text"]),
    ]


def test_punctuation_only_lines_require_exact_match(spark):
    texts = ["---\none", "}\ntwo", "---\nthree"]
    assert collect_cleaned_texts(spark, texts) == [*texts[:2], "three"]


def test_paragraphs_are_normalised_and_deduplicated_by_rank(spark):
    texts = [
        "Café au\nlait.\n\nown words",
        "so on\n\n CAFE\u0301,  au lait \n\nend",
        "Café au",
    ]
    config = RepeatConfig(paragraphs=True, min_words=2, passage_words=None)
    assert collect_cleaned_texts(spark, texts, config, -col("doc_id")) == [
        "own words",
        *texts[1:],
    ]


def test_removes_inline_passages_and_preserves_surrounding_text(spark):
    passages = [generate_text(f"passage {i}", 50 + i) for i in range(20)]
    parts = [
        (generate_text(-i, 5 + i), passages[i % 20], generate_text(1000 + i, 9))
        for i in range(60)
    ]
    texts = [f"{part[0]} a{i} {part[1]} z{i} {part[2]}" for i, part in enumerate(parts)]
    actual = collect_cleaned_texts(spark, texts)
    assert actual[:20] == texts[:20]
    for i in range(20, 60):
        prefix, shared, suffix = parts[i]
        assert actual[i].startswith(f"{prefix} a{i} ") and actual[i].endswith(
            f" z{i} {suffix}"
        )
        assert len(texts[i].split()) - len(actual[i].split()) >= max(
            35, len(shared.split()) - 30
        )


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_removes_duplicate_passages_in_full(spark, n_tasks):
    passages = [generate_text(f"passage {i}", 50 + 2 * i) for i in range(20)]
    # The first documents hold only the middle of each passage, so its ends must match later ones.
    middles = [" ".join(passage.split()[8:-8]) for passage in passages]
    shared = [*middles, *passages, *passages]
    contexts = [
        (f"{generate_text(-i, 5 + i)} a{i}", f"z{i} {generate_text(1000 + i, 9)}")
        for i in range(60)
    ]
    texts = [
        f"{prefix} {part} {suffix}"
        for (prefix, suffix), part in zip(contexts, shared, strict=True)
    ]
    rows = sorted(
        remove_repeats(make_documents_df(spark, texts).repartition(n_tasks)).collect()
    )
    assert [row.text for row in rows[:20]] == texts[:20]
    assert [row.text for row in rows[40:]] == [
        " ".join(context) for context in contexts[40:]
    ]
    assert [row.n_removed_chars for row in rows[40:]] == [
        len(passage) + 1 for passage in passages
    ]


def test_keeps_distinct_lines_on_rolling_hash_collision(spark):
    # Synthetic collision: a Thue-Morse sequence and its complement have the same polynomial hash mod 2 ** 64.
    sequence, complement = (
        " ".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    )
    assert collect_cleaned_texts(
        spark, [sequence, complement] * 2, RepeatConfig(passage_words=None)
    ) == [sequence, complement, "", ""]


def test_no_long_duplicate_passages_remain(spark, small_data):
    originals = dict(
        table(spark, small_data, "documents").select("doc_id", "text").collect()
    )
    ngram_counts = Counter()
    for row in texts_without_repeats(spark, small_data).collect():
        text = originals.pop(row.doc_id)
        assert_cuts_match_offsets(text, row)
        bounds = [
            0,
            *(offset for span in row.removed for offset in (span.start, span.end)),
            len(text),
        ]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True):
            words = tuple(text[start:end].split())
            ngram_counts.update(hash(words[i : i + 50]) for i in range(len(words) - 49))
    assert not originals and max(ngram_counts.values()) == 1


def capture_grouping_inputs(spark, monkeypatch, texts, n_tasks=1):
    """Return the rows that each ``mapInArrow`` pass emits for grouping."""
    pass_dfs, dataframe_cls = [], type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(*args):
        pass_dfs.append(map_in_arrow(*args))
        return pass_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    remove_repeats(
        make_documents_df(spark, texts).repartitionByRange(n_tasks, "doc_id")
    )
    return [df.collect() for df in pass_dfs]


@pytest.mark.parametrize("n_tasks", [1, 10])
def test_interior_passage_windows_are_shuffled_once_across_copies(
    spark, monkeypatch, n_tasks
):
    texts = [
        f"{generate_text(i, 5 + i)} {generate_text('passage', 1000)} z{i}"
        for i in range(10)
    ]
    _, window_rows = capture_grouping_inputs(spark, monkeypatch, texts, n_tasks)
    assert 900 < len(window_rows) < 1500


def test_repetitive_text_shuffles_few_rows_without_a_tie_breaker(spark, monkeypatch):
    for rows in capture_grouping_inputs(spark, monkeypatch, ["again and " * 1000]):
        assert len(rows) < 10 and {row.doc for row in rows} == {0}


def brute_force_cuts(texts, config):
    """Return each cleaned text and its removed spans, checking all units and all windows near duplicate passages."""
    width = config.passage_words - config.slack_words
    slack = config.slack_words
    words = [list(re.finditer(r"\S+", text)) for text in texts]

    def get_dedup_key(doc, start, length, kind):
        raw_words = [word[0] for word in words[doc][start : start + length]]
        normalised = [word.strip("-}") for word in raw_words]
        return tuple(normalised if any(normalised) else raw_words)

    def find_duplicates(candidates):
        first_seen = {}
        return [
            u
            for u in sorted(candidates)
            if first_seen.setdefault(get_dedup_key(*u), u[:2]) != u[:2]
        ]

    units = list(
        zip(
            *(column.tolist() for column in config.find(pa.array(texts))[:4]),
            strict=True,
        )
    )
    duplicates = find_duplicates(units)
    duplicate_keys = {get_dedup_key(*unit) for unit in duplicates}
    duplicate_docs = {doc for doc, *_, kind in duplicates if kind == repeats._TEXT}
    nearby_windows = {
        (doc, offset, width, kind)
        for doc, start, length, kind in units
        if kind == repeats._PASSAGE
        and get_dedup_key(doc, start, length, kind) in duplicate_keys
        for offset in range(
            max(start - slack, 0), min(start + slack, len(words[doc]) - width) + 1
        )
    }
    spans = [[] for _ in texts]
    for doc, start, length, kind in duplicates + find_duplicates(
        u for u in nearby_windows if u[0] not in duplicate_docs
    ):
        spans[doc].append(
            [words[doc][start].start(), words[doc][start + length - 1].end(), kind]
        )
    return [
        repeats._remove_spans(text, doc_spans)
        for text, doc_spans in zip(texts, spans, strict=True)
    ]


@pytest.mark.parametrize("broadcast_bytes", [skew.MAX_BROADCAST_BYTES, -1])
def test_window_pruning_matches_brute_force(spark, monkeypatch, broadcast_bytes):
    # Synthetic texts built from fragments of earlier texts, repeated words and punctuation-only runs.
    rng, pool = random.Random(0), [[]]
    for i in range(1500):
        fragments = [
            other[rng.randrange(9) :][:20] for other in rng.choices(pool[-20:], k=3)
        ]
        fragments += [
            generate_text(i, 9).split(),
            rng.choices(["--", "}"], k=6),
            [f"s{i % 50}", "é"] * 5,
        ]
        pool.append(sum(rng.sample(fragments, rng.randrange(4)), []))
    texts = [
        "".join(word + rng.choice("     \t\n") for word in words) for words in pool
    ]
    texts = rng.sample(texts, len(texts))
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    config = RepeatConfig(min_words=4, passage_words=7, slack_words=2)
    rows = sorted(
        remove_repeats(make_documents_df(spark, texts).repartition(3), config).collect()
    )
    assert [(row.text, row.removed) for row in rows] == brute_force_cuts(texts, config)


@pytest.mark.parametrize("doc_id", [7, None])
def test_distinguishes_texts_with_the_same_doc_id(spark, doc_id):
    passage = generate_text("passage", 200)
    texts = [f"a {passage} b", f"c {passage} d", None, ""]
    docs = spark.createDataFrame(
        [(doc_id, text) for text in texts * 2], "doc_id long, text string"
    )
    n_removed = sorted(row.n_removed_chars for row in remove_repeats(docs).collect())
    assert n_removed == [0] * 6 + [len(passage) + 1] * 2


def test_handles_edge_case_documents(odd_docs):
    result = remove_repeats(odd_docs)
    assert_columns_preserved(result, odd_docs, ["removed", "n_removed_chars"])
    row_counts = Counter((row.doc_id, row.text) for row in result.collect())
    assert row_counts.total() == odd_docs.count()
    assert row_counts[1, generate_text(1, 80)] == 2
    unchanged = [
        (7, None),
        (8, ""),
        (4, generate_text(4, 60)),
        (None, generate_text(6, 70)),
        (-(2**62), LONG_TEXT),
    ]
    assert all(row_counts[row] == 1 for row in [*unchanged, (2, ""), (None, "")])
