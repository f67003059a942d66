"""Deduplicate lines, paragraphs and passages across a corpus, keeping the first occurrence.

Each unit of text is normalized and hashed, digests are grouped across the corpus, and all but the
earliest occurrence of each are removed. Grouping shuffles only digests and offsets, not text.
A digest and its checksum total 96 bits, enough to distinguish a trillion units.

Units are whole texts and their lines or paragraphs. To detect passages pasted into the middle of a
line, selected word windows are also used as units. They are selected by winnowing (Schleimer,
Wilkerson and Aiken, 2003), which picks the same window in every copy of a long enough passage.
When a selected window occurs twice, a second pass groups all surrounding windows to find the
boundaries of the duplicate. It skips windows that the first pass already identified as duplicates.

Positions are word offsets, so all windows have the same length and copies of a passage align
regardless of whitespace. Only the spans to remove are converted to code point offsets.
"""

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    exists,
    inline,
    lag,
    last,
    lead,
    lit,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from pulsemart.llm.batches import (
    to_utf8_buffer,
    lengths_to_offsets,
    slice_by_bytes,
    register_pickle_by_value,
)
from pulsemart.llm.rows import (
    INPUT_PREFIX,
    prefix_columns,
    partitions_for,
    restore_columns,
    sanitize_text,
)
from pulsemart.llm.words import MAX_CHUNK_BYTES, Words, mix64
from pulsemart.operators.skew import broadcast_if_small
from pulsemart.session import materialize_as_table

# When removed spans overlap, the kind listed last takes precedence.
_KINDS = ("line", "passage", "text")
_LINE, _PASSAGE, _TEXT = range(len(_KINDS))

_SPANS_SCHEMA = "array<struct<start:int,end:int,kind:string>>"
_OCCURRENCE_SCHEMA = (
    "rank bigint, doc bigint, first int, length int, kind int, digest bigint, checksum int, "
    "source bigint, beats boolean"
)
_KEY = ["rank", "doc"]
_MAX_RANK = 2**63 - 1
_PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„–—"
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_ANY_SPACE = re.compile(r"\s*", re.ASCII)
_SPACE_IN_LINE = re.compile(r"[ \t]*")


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for duplicate detection.

    Texts and lines (with ``paragraphs``, blocks between blank lines) are compared if they have at
    least ``min_words`` words, by default all non-blank ones. A duplicate passage of at least
    ``passage_words`` is removed in full at any position. One up to ``slack_words`` shorter may also
    be removed. With ``passage_words=None``, only whole texts and lines are compared.
    """

    paragraphs: bool = False
    min_words: int = 1
    passage_words: int | None = 50
    slack_words: int = 15

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError("a unit needs at least one word")
        if (
            self.passage_words is not None
            and not 0 <= self.slack_words < self.passage_words
        ):
            raise ValueError("the slack must be shorter than a passage")

    @property
    def min_overlap(self) -> int:
        """The minimum word overlap of adjacent windows in a run, as guaranteed by winnowing."""
        return max((self.passage_words or 0) - 2 * self.slack_words - 1, 1)

    def find(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each unit's text index, word offset, length, kind, digest and checksum."""
        data, _ = to_utf8_buffer(texts)
        words = Words.of(texts, _normalise)
        line_starts, n_breaks = np.unique(
            np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))),
            return_counts=True,
        )
        bounds = np.union1d(
            line_starts[n_breaks >= (2 if self.paragraphs else 1)], words.offsets
        )
        runs = {_TEXT: self._long_parts(words.offsets), _LINE: self._long_parts(bounds)}
        if self.passage_words is not None and len(words.hashes) >= self.passage_words:
            runs[_PASSAGE] = self._winnowed(words)
        first, stop = map(np.concatenate, zip(*runs.values(), strict=True))
        kind = np.repeat(
            np.int32(list(runs)), [len(starts) for starts, _ in runs.values()]
        )
        return _describe_units(texts, words, first, stop, kind)

    def find_around(self, texts: pa.Array, anchors: pa.Array) -> tuple[np.ndarray, ...]:
        """Like ``find``, but for windows within ``slack_words`` of each text's runs of ``anchors``.

        Windows inside a duplicate run are skipped: they are removed with the run, and later copies
        will match its source. This requires two anchors, since a single one may match a line, and
        no punctuation-only window, since the source may use different punctuation.
        """
        words = Words.of(texts, _normalise)
        width = self.passage_words - self.slack_words
        slack = self.slack_words
        text_idx = np.repeat(np.arange(len(texts)), anchors.value_lengths().to_numpy())
        lower = words.offsets[text_idx]
        upper = words.offsets[text_idx + 1] - width
        first, stop, _, repeated = (
            field.to_numpy(False) for field in anchors.flatten().flatten()
        )
        left, right = lower + first, lower + stop - width

        word_counts = _cumulative_word_counts(words)
        n_punct_windows = lengths_to_offsets(
            word_counts[:-width] == word_counts[width:]
        )
        can_skip = (
            repeated
            & (left < right)
            & (n_punct_windows[left] == n_punct_windows[right + 1])
        )
        nearby = _in_ranges(
            words, np.maximum(left - slack, lower), np.minimum(right + slack, upper)
        )
        first = np.flatnonzero(
            nearby & ~_in_ranges(words, left[can_skip], right[can_skip])
        )
        kind = np.full(len(first), _PASSAGE, np.int32)
        return _describe_units(texts, words, first, first + width, kind)

    def _long_parts(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        long_enough = np.diff(bounds) >= self.min_words
        return bounds[:-1][long_enough], bounds[1:][long_enough]

    def _winnowed(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Select the windows with the minimum digest in any passage of ``passage_words`` words."""
        width = self.passage_words - self.slack_words
        first = np.arange(len(words.hashes) - width + 1)
        digests = words.digests(first, first + width)
        n_passages = len(first) - self.slack_words
        text_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
        within_text = first[:n_passages] + self.passage_words <= text_ends[:n_passages]

        shifts = [
            slice(shift, shift + n_passages) for shift in range(self.slack_words + 1)
        ]
        min_digests = reduce(np.minimum, (digests[shift] for shift in shifts))
        selected = np.zeros(len(first), bool)
        for shift in shifts:
            selected[shift] |= within_text & (digests[shift] == min_digests)
        return first[selected], first[selected] + width


def _normalise(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(pc.utf8_normalize(words, "NFKD")), _PUNCTUATION)


def _describe_units(
    texts: pa.Array, words: Words, first: np.ndarray, stop: np.ndarray, kind: np.ndarray
) -> tuple[np.ndarray, ...]:
    data, _ = to_utf8_buffer(texts)
    text_idx = np.searchsorted(words.offsets, first, side="right") - 1
    word_offset, length = np.int32([first - words.offsets[text_idx], stop - first])
    return text_idx, word_offset, length, kind, *_hash_runs(data, words, first, stop)


def _in_ranges(words: Words, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return a mask of the words that fall in any of the inclusive ranges."""
    mask = np.zeros(len(words.hashes), bool)
    for low, high in zip(lows.tolist(), highs.tolist(), strict=True):
        mask[low : high + 1] = True
    return mask


def _cumulative_word_counts(words: Words) -> np.ndarray:
    """Count the words before each position, excluding punctuation-only words."""
    return lengths_to_offsets(words.hashes != np.uint64(xxh3_64_intdigest(b"")))


def _to_code_point_offsets(
    data: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    continuation_bytes = np.flatnonzero((data & 0xC0) == 0x80)
    return [
        offsets - np.searchsorted(continuation_bytes, offsets)
        for offsets in byte_offsets
    ]


def _hash_runs(
    data: np.ndarray, words: Words, first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's digest and checksum.

    Punctuation-only runs are hashed by their original characters, so "}" differs from "---".
    """
    digest = words.digests(first, stop)
    checksum = words.checksums(first, stop)
    word_counts = _cumulative_word_counts(words)
    for i in np.flatnonzero(word_counts[first] == word_counts[stop]):
        raw_bytes = data[words.starts[first[i]] : words.ends[stop[i] - 1]]
        punctuation = b" ".join(raw_bytes.tobytes().split())
        digest[i], checksum[i] = xxh3_64_intdigest(punctuation), xxh32_intdigest(
            punctuation
        )
    return digest.view(np.int64), checksum.view(np.int32)


def remove_repeats(
    docs_df: DataFrame,
    config: RepeatConfig = RepeatConfig(),
    rank: Column | None = None,
) -> DataFrame:
    """Remove units of text that occur in an earlier document or earlier in the same document.

    Units are compared word by word, ignoring case, whitespace, Unicode form and surrounding
    punctuation. ``rank`` is a bigint that orders the documents and defaults to ``doc_id``.
    Adds ``removed`` (each span's ``start`` and ``end`` in code points of the original text) and
    ``n_removed_chars``, overwriting columns with those names. A span's ``kind`` is ``text`` if the
    whole text is a duplicate, ``passage`` if it contains a duplicate window, otherwise ``line``.

    All rows are returned, with empty text if everything was removed. Null and empty texts are
    unchanged. Null ranks sort last and ties are broken by hash. Rows with the same rank, id and
    text are treated as one document and get the same result. Empty input gives empty output.
    """
    register_pickle_by_value()
    rank = coalesce(
        (col("doc_id") if rank is None else rank).cast("bigint"), lit(_MAX_RANK)
    )
    # Only hash when there are ties to break, as the hash makes up a quarter of each shuffled row.
    ties_df = docs_df.groupBy(rank.alias("rank")).count().where(col("count") > 1)
    tiebreaker = (
        lit(0).cast("bigint") if ties_df.isEmpty() else xxhash64("doc_id", "text")
    )
    keyed_df = prefix_columns(docs_df, rank=rank, doc=tiebreaker, text=sanitize_text())

    texts = keyed_df.select(*_KEY, "text")
    matched_df = materialize_as_table(
        _collect_spans(_find_matches(texts, config.find, config), config)
    )
    spans = matched_df.select(*_KEY, inline("spans")).where("repeated").drop("repeated")
    if config.passage_words is not None:
        spans = spans.unionByName(_expand_passages(texts, matched_df, config))
    # All of these spans will be removed, so their source no longer matters.
    repeats_df = materialize_as_table(
        _collect_spans(spans.withColumn("source", lit(0)), config)
    )

    remove_udf = arrow_udf(
        _remove_spans_batch, f"struct<text:string,removed:{_SPANS_SCHEMA}>"
    )
    affected_text = when(col("spans").isNotNull(), sanitize_text(INPUT_PREFIX + "text"))
    edited_df = (
        keyed_df.join(repeats_df, _KEY, "left")
        .withColumn("edit", remove_udf(affected_text, "spans"))
        .withColumn(INPUT_PREFIX + "text", coalesce("edit.text", INPUT_PREFIX + "text"))
    )
    removed = coalesce("edit.removed", array().cast(_SPANS_SCHEMA))
    n_removed = aggregate(
        removed, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return restore_columns(
        edited_df, removed=removed, n_removed_chars=n_removed.cast("bigint")
    )


def _find_matches(
    texts: DataFrame, find_fn: Callable, config: RepeatConfig
) -> DataFrame:
    """Return the units from ``find_fn`` that occurred earlier, plus windows that recur later.

    Each spans the word range ``[first, stop)``. A unit that occurred earlier has a ``source``,
    shared by units of a text whose earlier occurrences are in one text at the same relative offset.
    """
    occurrences_df = texts.mapInArrow(
        lambda batches: (
            _collapse_runs(_find_occurrences(batch, find_fn), config)
            for batch in batches
            if batch.num_rows
        ),
        _OCCURRENCE_SCHEMA,
    )
    # To avoid skew, only a digest's first occurrence in each batch is compared across batches.
    by_digest = Window.partitionBy("digest", "checksum", "source")
    order_cols = (*_KEY, "first")
    window = by_digest.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest = {name: F.first(name).over(window) for name in (*order_cols, "kind")}
    has_earlier = (earliest[name] != col(name) for name in order_cols)
    has_later = (last(name).over(window) != col(name) for name in order_cols)
    first = col("first")
    source = xxhash64(*(earliest | {"first": earliest["first"] - first}).values())
    flagged_df = occurrences_df.withColumns(
        {
            "source": coalesce("source", when(reduce(or_, has_earlier), source)),
            "beats": reduce(or_, has_later, col("beats")),
        }
    )
    is_anchor = col("beats") & (col("kind") == _PASSAGE)
    return flagged_df.where(col("source").isNotNull() | is_anchor).select(
        *_KEY, "first", (first + col("length")).alias("stop"), "kind", "source"
    )


def _collect_spans(matches_df: DataFrame, config: RepeatConfig) -> DataFrame:
    """Collect matches into ``spans`` per document, merging window runs with equal or no source."""
    order_cols = ("kind", "first", "stop", "source")
    doc_window = Window.partitionBy(*_KEY).orderBy(*order_cols)
    running_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    kind, first, stop, source = map(col, order_cols)
    extends_run = (
        lag(kind).over(doc_window).eqNullSafe(kind)
        & lag(source).over(doc_window).eqNullSafe(source)
        & lag(stop).over(doc_window).between(first + config.min_overlap, stop)
    )
    run_start = last(when(col("opens"), first), ignorenulls=True).over(running_window)
    span = struct(first, stop, kind, source.isNotNull().alias("repeated"))
    return (
        matches_df.repartition(partitions_for(matches_df.sparkSession), *_KEY)
        .withColumn("opens", ~extends_run)
        .withColumns(
            {"first": run_start, "closes": lead("opens", default=True).over(doc_window)}
        )
        .where("closes")
        .groupBy(*_KEY)
        .agg(collect_list(span).alias("spans"))
    )


def _expand_passages(
    texts: DataFrame, matched_df: DataFrame, config: RepeatConfig
) -> DataFrame:
    """Find windows near an anchor (a matched window) that occurred earlier near another anchor.

    All copies of a long passage have the same anchors, so these windows cover it regardless of
    which earlier text has the longest match. Fully duplicate texts add nothing and are skipped.
    """
    is_copy = exists("spans", lambda span: span["kind"] == _TEXT)
    runs = F.filter("spans", lambda span: span["kind"] == _PASSAGE)
    anchors_df = matched_df.where((size(runs) > 0) & ~is_copy).select(
        *_KEY, runs.alias("anchors")
    )
    keys_df = broadcast_if_small(materialize_as_table(anchors_df.select(*_KEY)))
    joined_df = texts.join(keys_df, _KEY, "semi").join(anchors_df, _KEY)
    windows_df = _find_matches(
        joined_df.select(*_KEY, "text", "anchors"), config.find_around, config
    )
    return windows_df.where(col("source").isNotNull()).drop("source")


def _find_occurrences(batch: pa.RecordBatch, find_fn: Callable) -> pa.RecordBatch:
    """Apply ``find_fn`` to the columns from ``text`` onward and return distinct unit occurrences.

    ``source`` is set if the batch has an earlier occurrence, and ``beats`` if it has a later one.
    """
    results = []
    for chunk in slice_by_bytes(batch["text"], MAX_CHUNK_BYTES):
        text_idx, *rest = find_fn(*batch[chunk].columns[2:])
        results.append((text_idx + chunk.start, *rest))
    text_idx, *unit_columns = map(np.concatenate, zip(*results, strict=True))
    first, _, kind, digest, checksum = unit_columns

    keys = np.stack([batch["rank"].to_numpy(), batch["doc"].to_numpy()], axis=1)
    key_rank = np.unique(keys, axis=0, return_inverse=True)[1].ravel()[text_idx]
    order = np.lexsort((-kind, first, key_rank, checksum, digest))
    is_repeat = _same_as_previous(digest[order]) & _same_as_previous(checksum[order])
    same_position = (
        is_repeat & _same_as_previous(key_rank[order]) & _same_as_previous(first[order])
    )
    order, is_repeat = order[~same_position], is_repeat[~same_position]

    rank, doc = keys[text_idx[order]].T
    first, length, kind, digest, checksum = (column[order] for column in unit_columns)
    # Salt the source with the document key to spread duplicates of one digest across tasks.
    key_hash = _hash_columns(rank, doc, kind)
    source = _hash_columns(key_hash, np.roll(key_hash, 1), np.roll(first, 1) - first)
    columns = [
        rank,
        doc,
        first,
        length,
        kind,
        digest,
        checksum,
        pa.array(source, mask=~is_repeat),
    ]
    names = [*_KEY, "first", "length", "kind", "digest", "checksum", "source", "beats"]
    # Restore text order so that adjacent rows are similar and compress well.
    return pa.record_batch([*columns, np.roll(is_repeat, -1)], names).take(
        np.argsort(order)
    )


def _collapse_runs(batch: pa.RecordBatch, config: RepeatConfig) -> pa.RecordBatch:
    """Collapse each run of windows whose source is already known in the batch into one row."""
    first = batch["first"].to_numpy()
    source = batch["source"]
    stop = first + batch["length"].to_numpy()
    extends_run = (
        source.is_valid().to_numpy(False)
        & _same_as_previous(source.fill_null(0).to_numpy())
        & (np.roll(stop, 1) >= first + config.min_overlap)
    )
    length = pa.array(stop[np.roll(~extends_run, -1)] - first[~extends_run])
    return batch.filter(~extends_run).set_column(
        batch.column_names.index("length"), "length", length
    )


def _hash_columns(*columns: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes) + column.astype(np.uint64)
    return hashes.view(np.int64)


def _same_as_previous(values: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(values), bool)
    mask[1:] = values[1:] == values[:-1]
    return mask


def _to_char_spans(text: pa.StringScalar, spans: pa.ListScalar) -> list[list[int]]:
    """Convert spans from word offsets to code point offsets."""
    data = np.frombuffer(text.as_buffer(), np.uint8)
    word_bounds = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
    first, stop, kind = (
        spans.values.field(name).to_numpy() for name in ("first", "stop", "kind")
    )
    start, end = _to_code_point_offsets(
        data, word_bounds[::2][first], word_bounds[1::2][stop - 1]
    )
    return np.column_stack([start, end, kind]).tolist()


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    span_type = pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
    )
    edits = [
        (
            _remove_spans(text.as_py(), _to_char_spans(text, ranges))
            if ranges.is_valid
            else (None, None)
        )
        for text, ranges in zip(texts, spans, strict=True)
    ]
    return pa.array(
        edits, pa.struct([("text", pa.string()), ("removed", pa.list_(span_type))])
    )


def _remove_spans(
    text: str, spans: list[list[int]]
) -> tuple[str, list[tuple[int, int, str]]]:
    removed = list(_merge_adjacent_spans(text, spans))
    bounds = [0, *(offset for span in removed for offset in span[:2]), len(text)]
    remaining = (
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return "".join(remaining), removed


def _merge_adjacent_spans(
    text: str, spans: list[list[int]]
) -> Iterator[tuple[int, int, str]]:
    """Merge spans of the same kind that are separated only by whitespace.

    Each span is extended over its trailing whitespace, without joining the surrounding lines.
    """
    groups = []
    for start, end, kind in _make_disjoint(spans):
        prev_span = groups[-1][-1] if groups else None
        if prev_span is None or start > _ANY_SPACE.match(text, prev_span[1]).end():
            groups.append([[start, end, kind]])
        elif kind == prev_span[2]:
            prev_span[1] = end
        else:
            prev_span[1] = start
            groups[-1].append([start, end, kind])
    for group in groups:
        offset = group[0][0]
        space_pattern = (
            _ANY_SPACE if offset == 0 or text[offset - 1] == "\n" else _SPACE_IN_LINE
        )
        group[-1][1] = space_pattern.match(text, group[-1][1]).end()
        yield from ((start, end, _KINDS[kind]) for start, end, kind in group)


def _make_disjoint(spans: list[list[int]]) -> list[list[int]]:
    merged = []
    for start, end, kind in sorted(spans):
        if merged and start < merged[-1][1]:
            merged[-1][1:] = max(merged[-1][1], end), max(merged[-1][2], kind)
        else:
            merged.append([start, end, kind])
    return merged
