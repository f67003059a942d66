"""Detect benchmark contamination, including items whose numbers, names or units were changed.

Sliding windows over document templates are hash-joined to the benchmark's windows. Matches at the
same relative offset form an alignment, which is accepted if its slot values map consistently: equal
values stay equal and distinct values stay distinct. Only built-in functions are used, and a
broadcast Bloom filter prunes windows during the scan.

A document's ``trace`` is a fingerprint of its benchmark matches. Only one document per fingerprint
is aligned, so an instruction shared by many items and documents does not cause a join explosion.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    md5,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from pulsemart.llm.rows import (
    doc_key,
    prefix_columns,
    partitions_for,
    restore_columns,
    sanitize_text,
)
from pulsemart.llm.templates import is_slot, template_windows, tokenize
from pulsemart.operators.skew import (
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
    salted_join,
)
from pulsemart.session import materialize_as_table

# The blocked Bloom filter has at most 2**20 rows of 16 bytes, regardless of benchmark size.
SIEVE_BLOCK_BITS = 20

_MATCH_COLUMNS = ("item_id", "matched_tokens", "coverage", "changed_slots")


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document leaks a benchmark item.

    Matching windows of ``window`` tokens must cover at least ``min_tokens`` tokens or a
    ``min_coverage`` fraction of the item. Items shorter than ``window`` form a single window, and
    items under ``min_item_tokens`` are too short to distinguish from chance matches. Consistency is
    the smaller of the two sides' distinct slot value counts divided by the number of distinct value
    pairs, so 1 means a one-to-one substitution.

    Windows that are mostly slots can match different values only within an anchored alignment. An
    alignment is anchored if it has a window that qualifies on its own, or at least ``window / 2``
    literal tokens. If it covers ``min_coverage`` of the item, ``min_item_tokens / 2`` are enough.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.8
    min_consistency: float = 0.75
    min_item_tokens: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per document (``doc``, its id and hash) and leaked ``benchmark`` item.

    ``matched_tokens`` and ``coverage`` measure how much of the item matched, and ``changed_slots``
    counts its substituted values. Matching ignores case and punctuation. Null and empty texts never
    match, null ids are treated as regular ids, and duplicate rows in either input count once.
    """
    fingerprints, matches = _search_leaks(docs, benchmark, config)
    return salted_join(fingerprints, matches, ["trace"]).drop("trace")


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the number of leaked items (``n_items``) to each document.

    Also adds the ``find_leaks`` columns for the item with the highest coverage, breaking ties by
    lowest id. These are null for clean documents. Existing columns with the same names are
    overwritten, and duplicate rows get the same flags. An empty benchmark marks every document as
    clean, and empty input produces empty output.
    """
    leaks = materialize_as_table(_best_leak_per_doc(docs, benchmark, config))
    return restore_columns(
        prefix_columns(docs, doc=doc_key()).join(
            broadcast_if_small(leaks), "doc", "left"
        ),
        contaminated=col("n_items").isNotNull(),
        n_items=zeroifnull("n_items"),
        **{name: col("best")[name] for name in _MATCH_COLUMNS},
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_leaks`` marks as contaminated, preserving the input schema."""
    leaks = materialize_as_table(
        _best_leak_per_doc(docs, benchmark, config).select("doc")
    )
    return restore_columns(
        prefix_columns(docs, doc=doc_key()).join(
            broadcast_if_small(leaks), "doc", "anti"
        )
    )


def _best_leak_per_doc(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each contaminated ``doc`` with ``n_items`` and its ``best`` match by coverage."""
    fingerprints, matches = _search_leaks(docs, benchmark, config)
    sort_key = struct((-col("coverage")).alias("shortfall"), *_MATCH_COLUMNS)
    best_matches = materialize_as_table(
        matches.groupBy("trace").agg(
            count("*").alias("n_items"), F.min(sort_key).alias("best")
        )
    )
    doc_matches = lookup_join(
        fingerprints, best_matches, "trace", fits_broadcast(best_matches)
    )
    return doc_matches.where(col("n_items").isNotNull()).drop("trace")


def _search_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate documents' fingerprints (``trace``) and the leaked items per fingerprint."""
    index = materialize_as_table(_build_benchmark_index(benchmark, config))
    widths = sorted(row.width for row in index.select("width").distinct().collect())
    tokenized = docs.select(
        doc_key().alias("doc"), tokenize(sanitize_text()).alias("tokens")
    )
    windows = template_windows(tokenized, widths or [config.window]).drop(
        "template", "loose"
    )
    windows = materialize_as_table(_prefilter_windows(windows, index))

    fingerprints = materialize_as_table(_fingerprint_docs(windows, index))
    representatives = fingerprints.groupBy("trace").agg(F.min("doc").alias("doc"))
    # Repartition before joining the index, since windows shared by many items fan out.
    repartitioned = windows.join(representatives, "doc").repartition(
        partitions_for(docs.sparkSession), "trace"
    )
    return fingerprints, _align_matches(
        repartitioned.join(broadcast_if_small(index), ["digest", "width"]), config
    )


def _fingerprint_docs(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Hash each document's indexed windows, their values and relative offsets into a ``trace``."""
    indexed_digests = materialize_as_table(
        index.select("digest", lit(True).alias("known")).distinct()
    )
    hits = lookup_join(
        windows, indexed_digests, "digest", fits_broadcast(indexed_digests)
    ).where("known")
    hit = struct("position", xxhash64("digest", "values").alias("window"))
    hits_by_doc = hits.groupBy("doc").agg(sort_array(collect_set(hit)).alias("marks"))
    start = col("marks")[0]["position"]
    relative_hits = transform(
        "marks", lambda x: x.withField("position", x["position"] - start)
    )
    return hits_by_doc.select("doc", unhex(md5(to_json(relative_hits))).alias("trace"))


def _align_matches(hits: DataFrame, config: MatchConfig) -> DataFrame:
    """Align window hits and return ``_MATCH_COLUMNS`` for each qualifying ``trace`` and item."""

    def slot_pair(item_value: Column, doc_value: Column) -> Column:
        return when(
            item_value.isNotNull(),
            struct(item_value.alias("was"), lower(doc_value).alias("now")),
        )

    covered = sequence("item_position", col("item_position") + col("width") - 1)
    literals = F.filter(covered, lambda _, i: get("slots", i).isNull())
    pairs = array_compact(zip_with("slots", "values", slot_pair))

    def aggregate_hits(condition: Column) -> Column:
        fields = {"covered": covered, "pairs": pairs}
        return struct(
            *(
                _array_union_agg(when(condition, field)).alias(name)
                for name, field in fields.items()
            )
        )

    alignments = hits.groupBy(
        "trace", "item", col("position") - col("item_position")
    ).agg(
        aggregate_hits(lit(True)).alias("whole"),
        aggregate_hits(~col("loose")).alias("firm"),
        size(_array_union_agg(when(col("loose"), literals))).alias("n_literals"),
    )
    substitutions = F.filter("pairs", lambda slot: slot["was"] != slot["now"])
    matches = (
        alignments.select("trace", "item", inline(_accepted_alignments(config)))
        .groupBy("trace", "item")
        .agg(
            size(_array_union_agg(col("covered"))).alias("matched_tokens"),
            size(_array_union_agg(substitutions["was"])).alias("changed_slots"),
        )
        .withColumn("coverage", col("matched_tokens") / col("item.n_tokens"))
    )
    meets_min_tokens = col("matched_tokens") >= config.min_tokens
    return matches.where(
        meets_min_tokens | (col("coverage") >= config.min_coverage)
    ).select("trace", "item.item_id", "matched_tokens", "coverage", "changed_slots")


def _accepted_alignments(config: MatchConfig) -> Column:
    """Return an alignment's valid variants: all windows (``whole``) and non-loose ones (``firm``).

    Checking them separately prevents inconsistent loose windows from masking a valid match.
    """

    def is_consistent(variant: Column) -> Column:
        pairs = variant["pairs"]
        n_values = least(
            *(size(array_distinct(pairs[side])) for side in ("was", "now"))
        )
        has_coverage = size(variant["covered"]) > 0
        return has_coverage & (n_values >= config.min_consistency * size(pairs))

    covers_item = size("whole.covered") / col("item.n_tokens") >= config.min_coverage
    is_anchored = (
        (size("firm.covered") > 0)
        | (2 * col("n_literals") >= config.window)
        | (covers_item & (2 * col("n_literals") >= config.min_item_tokens))
    )
    return F.filter(array(when(is_anchored, col("whole")), "firm"), is_consistent)


def _build_benchmark_index(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Index the benchmark's windows. ``slots`` holds slot values, with null for literal tokens.

    Names can't be detected in all-lowercase or all-uppercase text, so both variants are indexed too.
    """
    text = sanitize_text()
    n_tokens = size(tokenize(text))
    item = struct(
        "item_id", xxhash64(text).alias("text_hash"), n_tokens.alias("n_tokens")
    )
    case_variants = array(
        *(tokenize(variant) for variant in (text, lower(text), upper(text)))
    )
    items = benchmark.select(item.alias("item"), case_variants.alias("spellings"))
    items = items.select("item", explode("spellings").alias("tokens"))
    widths = range(min(config.min_item_tokens, config.window), config.window + 1)
    slots = zip_with(
        "template", "values", lambda token, value: when(is_slot(token), lower(value))
    )
    position = col("position").alias("item_position")
    return (
        template_windows(items, widths)
        .where(col("width") == least("item.n_tokens", lit(config.window)))
        .select("digest", "width", "loose", "item", position, slots.alias("slots"))
        .distinct()
    )


def _prefilter_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prune windows with a Bloom filter of the index digests. There are no false negatives."""
    block = shiftrightunsigned("digest", 64 - SIEVE_BLOCK_BITS)
    bit_positions = (
        shiftright("digest", 6 * k).bitwiseAND(63).cast("int") for k in range(3)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = index.groupBy(block.alias("block")).agg(bit_or(mask).alias("bits"))
    might_contain = (block == col("block")) & (col("bits").bitwiseAND(mask) == mask)
    return windows.join(broadcast(bloom_filter), might_contain, "semi")


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate arrays into their distinct elements. Each group spans one document-item pair."""
    return array_distinct(flatten(collect_set(arrays)))
