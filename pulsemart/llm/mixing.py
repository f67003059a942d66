"""Mix sources to target weights by Poisson resampling, using only built-in functions.

A source's repetition rate is its target size divided by its actual size. Each document's copy count
is drawn from a Poisson distribution with that mean. Draws are hash-based, so a source never has to
be collected into one partition and task retries are deterministic.
"""

from collections.abc import Mapping
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from pulsemart.llm.rows import (
    let,
    prefix_columns,
    partitions_for,
    stored_size,
    restore_columns,
)
from pulsemart.operators.skew import fits_broadcast, lookup_join
from pulsemart.session import materialize_as_table

# Larger means are split into draws with at most this mean, whose sum is also Poisson. A single draw
# falls outside the CDF table with probability below 1e-18.
MAX_MEAN_PER_DRAW = 16
CDF_TABLE_LENGTH = 64

# A document's copies are generated in batches of this size so they can be spread across tasks.
COPIES_PER_RUN = 1024


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str, float],
    default_weight: float = 0.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Compute ``size``, ``n_bytes``, target ``share`` and repetition ``rate`` per ``source``.

    The mix is ``epochs`` times the corpus size, measured in bytes unless ``size`` provides another
    per-document measure. Sources missing from ``weights``, including the null source, use
    ``default_weight``. Shares are normalized over the sources that are present with a positive size.
    """
    if min(epochs, default_weight, *weights.values()) < 0:
        raise ValueError("weights and epochs must not be negative")
    weight_map = create_map(
        *(lit(x) for name, w in weights.items() for x in (name, float(w)))
    )
    weight = coalesce(
        weight_map.cast("map<string,double>")[col("source")], lit(default_weight)
    )
    sources = materialize_as_table(
        docs.groupBy("source")
        .agg(
            F.sum(stored_size() if size is None else size).alias("size"),
            F.sum(stored_size()).alias("n_bytes"),
        )
        .withColumn("weight", when(col("size") > 0, weight))
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = zeroifnull(try_divide("weight", lit(total_weight or 0.0)))
    rate = zeroifnull(try_divide(share * epochs * float(total_size or 0), "size"))
    return sources.select(
        "source", "size", "n_bytes", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, annotate: bool = True
) -> DataFrame:
    """Resample documents at their sources' ``repetition_rates`` and shuffle the result.

    ``annotate`` adds the source's ``rate``, the document's ``n_copies``, a zero-based ``copy`` index
    and the ``shuffle_key`` used to sort the result, overwriting columns with the same names. The
    output rows and their order depend only on the data and ``seed``.

    Null ids, texts and sources are treated as regular values. Rows that match on all three get the
    same copy count and keys. Sources without a rate are dropped. Empty input produces empty output.
    """
    max_rate, n_bytes = rates.agg(
        F.max("rate"), F.sum(col("rate") * col("n_bytes"))
    ).first()
    n_partitions = partitions_for(docs.sparkSession, n_bytes or 0)

    cdf_tables = _poisson_tables(rates)
    row_seed = xxhash64(lit(seed), "doc_id", xxhash64("source"), "text")
    keyed_docs = prefix_columns(docs, source=struct("source"), dice=row_seed)
    sampled = lookup_join(keyed_docs, cdf_tables, "source", fits_broadcast(cdf_tables))
    sampled = sampled.withColumn("n_copies", _poisson_count())

    batches = sampled.withColumn(
        "run", explode(_range_array(lit(0), col("n_copies"), COPIES_PER_RUN))
    )
    if (max_rate or 0) > COPIES_PER_RUN:
        batches = batches.repartition(n_partitions, "dice", "run")
    batch_end = least(col("run") + COPIES_PER_RUN, "n_copies")
    copies = batches.withColumn("copy", explode(_range_array(col("run"), batch_end, 1)))

    # Keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    shuffled = (
        copies.withColumn("shuffle_key", _uniform("order", col("copy")))
        .repartitionById(n_partitions, (col("shuffle_key") * n_partitions).cast("int"))
        .sortWithinPartitions("shuffle_key")
    )
    annotation_columns = ("rate", "n_copies", "copy", "shuffle_key") if annotate else ()
    return restore_columns(shuffled, **{name: col(name) for name in annotation_columns})


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Return the number of ``draws`` to sum and the ``cdf`` of a single draw for each source."""
    n_draws = greatest(ceil(col("rate") / MAX_MEAN_PER_DRAW), lit(1))
    mean = col("rate") / n_draws
    factorials = lit([float(factorial(k)) for k in range(CDF_TABLE_LENGTH)])
    pmf = transform(
        factorials, lambda k_factorial, k: exp(-mean) * F.pow(mean, k) / k_factorial
    )

    def accumulate(acc: Column, prob: Column) -> Column:
        return array_append(acc, zeroifnull(try_element_at(acc, lit(-1))) + prob)

    cdf = aggregate(pmf, array().cast("array<double>"), accumulate)
    source = struct("source").alias("source")
    return rates.select(source, "rate", n_draws.alias("draws"), cdf.alias("cdf"))


def _poisson_count() -> Column:
    def inverse_cdf(prob: Column) -> Column:
        return F.size(F.filter("cdf", lambda cumulative_prob: cumulative_prob <= prob))

    return aggregate(
        sequence(lit(1), "draws"),
        lit(0).cast("bigint"),
        lambda acc, draw: acc + let(_uniform("count", draw), inverse_cdf),
    )


def _uniform(salt: str, index: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) for a document, ``salt`` and ``index``."""
    return shiftrightunsigned(xxhash64("dice", lit(salt), index), 11) / float(2**53)


def _range_array(start: Column, stop: Column, step: int) -> Column:
    return when(stop > start, sequence(start, stop - 1, lit(step)))
