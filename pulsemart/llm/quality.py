"""Threshold-based quality rules, compiled into a single expression over a document's text.

The expression uses only built-in functions, so evaluating a corpus takes one scan and no shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from pulsemart.llm.rows import let, alias_columns, sanitize_text
from pulsemart.llm.vocabulary import STOP_WORDS

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
NON_LETTER = r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"
CAPITAL = r"\p{Lu}"
# Matches most of a typical text, but never symbols, non-letters or uppercase letters.
PLAIN_RUN = r"[a-z\s]+"
BULLET_LINE = r"^\s*[-*•‣◦]"
WINDOW_WORDS = 5

# Maps each ratio to its (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "echo_word_share": ("n_echo_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on a count or ratio, applied to texts of at least ``min_words`` words."""

    name: str
    signal: str
    low: float = -inf
    high: float = inf
    min_words: int = 0

    def is_broken(self, signals: dict[str, Column]) -> Column:
        """Return whether a text violates the rule. A ratio with a zero denominator never does."""
        if self.signal not in signals:
            raise ValueError(
                f"rule {self.name}: {self.signal} is not one of {', '.join(signals)}"
            )
        value = signals[self.signal]
        return (signals["n_words"] >= self.min_words) & ~value.between(
            self.low, self.high
        )


# Based on Rae et al., "Scaling Language Models" (2021), appendix A, relaxed for short texts.
RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("odd_word_length", "mean_word_length", low=3, high=12),
    Rule("symbols", "symbols_per_word", high=0.1),
    Rule("few_letters", "non_letter_share", high=0.6),
    Rule("shouting", "capital_share", high=0.4),
    Rule("few_stop_words", "stop_word_share", low=0.05, min_words=50),
    Rule("stuttering", "echo_word_share", high=0.5),
    Rule("repeated_passages", "repeat_word_share", high=0.2),
    Rule("repeated_lines", "dup_line_share", high=0.5),
    Rule("bullet_list", "bullet_line_share", high=0.9, min_words=50),
    Rule("teasers", "ellipsis_line_share", high=0.5, min_words=50),
)


def assess_quality(
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct with a text's counts, ``RATIOS``, ``broken_rules`` and ``kept`` flag.

    Words are delimited by ASCII whitespace, and lines without a word are ignored.
    ``n_dup_lines`` counts duplicates of an earlier line, ``n_echo_words`` counts words equal to the
    previous word, and ``n_repeat_words`` counts words in a 5-gram that occurs at least twice.

    Null text is treated as empty: counts are 0 and ratios are null. Long texts are processed in
    full, in roughly linear time. Rows are evaluated independently, so duplicates get equal results.
    """

    def evaluate_rules(counts: Column) -> Column:
        signals = {name: counts[name] for pair in RATIOS.values() for name in pair}
        for name, (numerator, denominator) in RATIOS.items():
            signals[name] = try_divide(counts[numerator], counts[denominator])
        rule_names = array(
            *(when(rule.is_broken(signals), rule.name) for rule in rules)
        )
        failed = array_compact(rule_names.cast("array<string>"))
        return struct(
            *alias_columns(
                signals | {"broken_rules": failed, "kept": size(failed) == 0}
            )
        )

    return let(
        let(sanitize_text(text), lambda col: _text_counts(col, stop_words)),
        evaluate_rules,
    )


def filter_by_quality(
    docs_df: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return documents that pass every rule, with all columns. Empty input gives empty output."""
    return docs_df.where(assess_quality("text", rules, stop_words)["kept"])


def _text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def build_counts(words: Column, lines: Column, special_chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(special_chars, lit(SYMBOL)),
            "n_non_letters": regexp_count(special_chars, lit(NON_LETTER)),
            "n_capitals": regexp_count(special_chars, lit(CAPITAL)),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_variants))
            ),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *alias_columns(
                {name: value.cast("bigint") for name, value in counts.items()}
            )
        )

    parts = {
        "words": regexp_extract_all(text, lit(WORD), 0),
        "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        "unusual": regexp_replace(text, PLAIN_RUN, ""),
    }
    return let(
        struct(*alias_columns(parts)),
        lambda col: build_counts(*(col[name] for name in parts)),
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )

    ngrams = transform(sequence(lit(0), size(words) - WINDOW_WORDS), build_ngram)
    hashes = transform(words, lambda word: xxhash64(word))
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(let(hashes, _all_digests_distinct), 0)
        .otherwise(let(_duplicate_window_starts(ngrams), _count_covered_words))
    )


def _all_digests_distinct(hashes: Column) -> Column:
    """Return whether all n-gram digests differ, letting most texts skip building n-gram strings."""

    def hash_ngram(first_hash: Column, start: Column) -> Column:
        shifted = (shiftleft(get(hashes, start + i), i) for i in range(1, WINDOW_WORDS))
        return reduce(lambda left, right: left.bitwiseXOR(right), shifted, first_hash)

    n_ngrams = size(hashes) - WINDOW_WORDS + 1
    digests = transform(F.slice(hashes, 1, n_ngrams), hash_ngram)
    return size(array_distinct(digests)) == n_ngrams


def _duplicate_window_starts(ngrams: Column) -> Column:
    """Return the start positions of duplicate n-grams. Sorting makes duplicates adjacent."""

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(get(ordered, i + step)["window"] for step in (-1, 1))
            )

        return sort_array(F.filter(ordered, is_duplicate)["start"])

    entries = transform(
        ngrams, lambda text, i: struct(text.alias("window"), i.alias("start"))
    )
    return let(sort_array(entries), find_duplicate_starts)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at ascending ``starts``, counting overlaps once."""
    gaps = transform(starts, lambda start, i: get(starts, i + 1) - start)
    return aggregate(gaps, lit(0), lambda acc, gap: acc + least(gap, lit(WINDOW_WORDS)))
