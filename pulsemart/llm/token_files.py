"""Store a corpus as token IDs in Parquet list columns, with a layout that supports partial reads.

A token store is a directory with two tables. ``documents`` has one row per document, sorted by
``doc_id`` within and across files, with offsets relative to the start of each file's partition.
``parts`` holds each partition's offset in the global token stream, which avoids a second
tokenization pass. It is written last, so a store without it is incomplete.
"""

from array import array
from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from pulsemart.llm.batches import (
    to_utf8_buffer,
    lengths_to_offsets,
    slice_by_bytes,
    register_pickle_by_value,
)
from pulsemart.llm.pieces import MAX_CHUNK_BYTES, Pieces, supports_splitting
from pulsemart.llm.rows import sanitize_text
from pulsemart.operators.skew import broadcast_if_small

# Latin letters with an optional leading space, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_LETTERS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


@dataclass(frozen=True)
class TokenStoreLayout:
    """Token ID encoding and Parquet row group and page sizes for a token store.

    Parquet keeps min/max statistics for every row group and, in its page indexes, for every page.
    A filter on IDs or offsets therefore reads a few pages instead of scanning the whole store.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def options(self) -> dict[str, str]:
        """Return Parquet writer options. Integers are delta-encoded if the dictionary is disabled."""
        use_dictionary = {"dictionary": "true", "delta": "false"}[self.encoding]
        sorted_cols = ("doc_id", "start_in_part", "end_in_part")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": use_dictionary,
            **{f"parquet.enable.dictionary#{name}": "false" for name in sorted_cols},
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "8",
        }


def encode(
    tokenizer: Tokenizer, texts: pa.Array, end_id: int, cut: bool
) -> pa.ListArray:
    """Encode each text and append ``end_id``. Pass ``supports_splitting(tokenizer)`` as ``cut``."""
    pieces = Pieces.of(texts, cut)
    # Pass plain words directly to the model, since preprocessing would only remap their bytes.
    is_word = pc.match_substring_regex(pieces.distinct, _PLAIN_WORD).to_numpy(
        zero_copy_only=False
    )
    is_word = is_word & (cut and tokenizer.normalizer is None)
    data, word_offsets = to_utf8_buffer(pieces.distinct.filter(is_word))
    byte_chars, _ = charmap_decode(data, "strict", _BYTE_LETTERS)

    # Build a ragged lookup array of token IDs: the end ID, then plain words, then other pieces.
    flat_ids = array("i", [end_id])
    offsets = array("i", [0, 1])
    tokenize = tokenizer.model.tokenize
    for start, end in pairwise(word_offsets.tolist()):
        for token in tokenize(byte_chars[start:end]):
            flat_ids.append(token.id)
        offsets.append(len(flat_ids))
    for piece in pieces.distinct.filter(~is_word).to_pylist():
        flat_ids.fromlist(tokenizer.encode(piece, add_special_tokens=False).ids)
        offsets.append(len(flat_ids))

    piece_to_row = np.where(
        is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word)
    )
    row_idx = np.insert(
        piece_to_row.astype(np.int32)[pieces.which], pieces.offsets[1:], 0
    )
    ids = pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(flat_ids)).take(
        row_idx
    )
    text_row_offsets = pieces.offsets + np.arange(len(pieces.offsets))
    return pa.ListArray.from_arrays(ids.offsets.take(text_row_offsets), ids.values)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: TokenStoreLayout = TokenStoreLayout(),
) -> None:
    """Tokenize whole documents into a new token store at ``path``, appending ``end_id`` to each.

    Columns listed in ``metadata`` are nested in a struct of that name to avoid name collisions.
    A null or empty text encodes to just the end ID. Null document IDs sort first, ties are broken
    by text hash, and duplicate rows are preserved. Empty input produces an empty store. The
    shuffle runs before tokenization because texts are smaller than their token IDs.
    """
    register_pickle_by_value()
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    can_split = supports_splitting(tokenizer)
    # The tokenizer is as large as its file. Broadcast it to load it once per worker, not per task.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_offset = 0
        for batch in batches:
            for chunk_slice in slice_by_bytes(batch["text"], MAX_CHUNK_BYTES):
                ids = encode(
                    tokenizer_bc.value, batch["text"][chunk_slice], end_id, can_split
                )
                offsets = next_offset + lengths_to_offsets(
                    ids.value_lengths().to_numpy()
                )
                next_offset = offsets[-1]
                passthrough = batch[chunk_slice].drop_columns("text")
                yield pa.record_batch(
                    [*passthrough.columns, offsets[:-1], offsets[1:], ids],
                    [*passthrough.column_names, "start_in_part", "end_in_part", "ids"],
                )

    metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
    input_df = docs.select("doc_id", *metadata_cols, sanitize_text().alias("text"))
    sorted_df = (
        input_df.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange("doc_id", "text_hash")
        .sortWithinPartitions("doc_id", "text_hash")
        .select(*input_df.columns, spark_partition_id().alias("part"))
    )
    token_schema = "start_in_part bigint, end_in_part bigint, ids array<int>"
    encoded_df = sorted_df.mapInArrow(
        encode_partition, f"{sorted_df.drop('text').schema.toDDL()}, {token_schema}"
    )
    encoded_df.write.options(**layout.options()).parquet(f"{path}/documents")
    _write_parts(docs.sparkSession, path)


def _write_parts(spark: SparkSession, path: str) -> None:
    docs = spark.read.parquet(f"{path}/documents")
    parts_df = docs.groupBy("part").agg(F.max("end_in_part").alias("length"))
    end = F.sum("length").over(Window.orderBy("part"))
    bounds = {"part_start": end - col("length"), "part_end": end}
    parts_df.withColumns(bounds).drop("length").write.parquet(f"{path}/parts")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, optional ``metadata``, ``ids``, ``start`` and ``n_tokens``.

    Supports column pruning and predicate pushdown on ``doc_id`` and metadata.
    """
    return _with_global_offsets(
        spark.read.parquet(f"{path}/documents"), spark.read.parquet(f"{path}/parts")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in ``[start, stop)`` as rows of ``doc_id``, ``start`` and ``ids``."""
    parts_df = spark.read.parquet(f"{path}/parts")
    parts_df = parts_df.where((col("part_end") > start) & (col("part_start") < stop))
    bounds = struct("part", "part_start")
    first, last = parts_df.agg(F.min(bounds), F.max(bounds)).first()
    overlaps_range = lit(False)
    if first and start < stop:
        part = col("part")
        overlaps_range = (
            part.between(first.part, last.part)
            & ((part > first.part) | (col("end_in_part") > start - first.part_start))
            & ((part < last.part) | (col("start_in_part") < stop - last.part_start))
        )
    docs = _with_global_offsets(
        spark.read.parquet(f"{path}/documents").where(overlaps_range), parts_df
    )
    begin = greatest("start", lit(start))
    end = least(col("start") + col("n_tokens"), lit(stop))
    ids = F.slice(
        "ids", (begin - col("start") + 1).cast("int"), (end - begin).cast("int")
    )
    return docs.select("doc_id", begin.alias("start"), ids.alias("ids"))


def _with_global_offsets(docs: DataFrame, parts_df: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(parts_df), "part").select(
        *docs.drop("part", "start_in_part", "end_in_part").columns,
        (col("part_start") + col("start_in_part")).alias("start"),
        (col("end_in_part") - col("start_in_part")).alias("n_tokens"),
    )
