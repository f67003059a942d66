"""Vectorised BPE token counting that processes a batch's pre-tokens as one ragged NumPy array.

The tokenizer's normaliser and pre-tokenizer run once per distinct word in a batch. Each iteration
then merges the lowest-ranked pair in every pre-token, until no mergeable pairs remain. The
remaining symbols are the tokens.
"""

import json
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulsemart.llm.batches import (
    lengths_to_offsets,
    slice_by_bytes,
    row_sums,
    register_pickle_by_value,
)
from pulsemart.llm.pieces import (
    MAX_CHUNK_BYTES,
    Pieces,
    supports_splitting,
    has_plain_added_tokens,
)
from pulsemart.llm.rows import sanitize_text

PIECES_PER_MERGE = 16_384

_NO_RANK = np.iinfo(np.int32).max
_STALE = -1


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace the ``n_tokens`` column with each document's token count.

    ``tokenizer_file`` must be a byte-level BPE in the ``tokenizers`` format. Counts match that
    library's, without BOS/EOS tokens, padding or truncation. A special token in the text counts as
    one token. Null and empty texts have 0 tokens, and long texts are counted in full.
    Rows are processed independently, without a shuffle. Empty input produces empty output.
    """
    register_pickle_by_value()
    counter = TokenCounter(Tokenizer.from_file(tokenizer_file))

    @arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(counter.count(texts))

    return docs.withColumn("n_tokens", n_tokens(sanitize_text()))


class Merges:
    """Array-backed BPE model. Sequences end with a space, which byte-level pre-tokens never contain."""

    def __init__(self, model: dict) -> None:
        vocab, merges = model["vocab"], model["merges"]
        self.end = max(vocab.values()) + 1
        alphabet = ByteLevel.alphabet()
        self.inner = np.full(max(map(ord, alphabet)) + 1, self.end, np.int32)
        self.final = self.inner.copy()
        for char in alphabet:
            self.inner[ord(char)] = vocab[char]
            self.final[ord(char)] = vocab[char + (model["end_of_word_suffix"] or "")]

        left_ids, right_ids = (
            np.array([vocab[pair[side]] for pair in merges]) for side in (0, 1)
        )
        self.products = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        pair_keys = self._pair(left_ids, right_ids)
        order = np.argsort(pair_keys)
        self.pairs = np.append(pair_keys[order], np.iinfo(np.int64).max)
        self.ranks = np.append(order, _NO_RANK).astype(np.int32)

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self.end + 1) + right.astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = self._pair(left, right)
        idx = np.searchsorted(self.pairs, pair_keys)
        return np.where(
            self.pairs[idx] == pair_keys, self.ranks[idx], np.int32(_NO_RANK)
        )

    def count(self, pre_tokens: list[str]) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges."""
        code_points = np.frombuffer(
            " ".join([*pre_tokens, ""]).encode("utf-16-le"), "<u2"
        )
        ends = np.flatnonzero(code_points == ord(" "))
        symbols = self.inner[code_points]
        symbols[ends - 1] = self.final[code_points[ends - 1]]
        ranks = self._rank(symbols, np.roll(symbols, -1))
        lengths = np.diff(ends, prepend=-1)
        counts = np.zeros_like(lengths)
        active_rows = np.arange(len(lengths))

        while len(active_rows):
            counts[active_rows] = lengths - 1
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_RANK
            keep_mask = np.repeat(can_merge, lengths)
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == np.repeat(min_ranks, lengths)))
            )
            symbols[merge_idx] = self.products[ranks[merge_idx]]
            ranks[merge_idx] = _STALE
            keep_mask[merge_idx + 1] = False

            active_rows = active_rows[can_merge]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)[can_merge]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale_idx = np.flatnonzero(ranks == _STALE)
            for left_idx in (stale_idx - 1, stale_idx):
                ranks[left_idx] = self._rank(symbols[left_idx], symbols[left_idx + 1])
        return counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each overlapping run (as in "aaaaa"), starting from the left."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) % 2 == 0]


class TokenCounter:
    """Batch token counter. Raises ``ValueError`` for tokenizers it cannot count correctly."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        spec = json.loads(tokenizer.to_str())
        if not (_is_plain_bpe(spec) and has_plain_added_tokens(tokenizer)):
            raise ValueError("token counts need a plain byte-level BPE tokenizer")
        added_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self.added_tokens = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.cut = supports_splitting(tokenizer)
        self.merges = Merges(spec["model"])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        counts = np.zeros(len(texts), np.int64)
        for chunk_slice in slice_by_bytes(texts, MAX_CHUNK_BYTES):
            pieces = Pieces.of(texts[chunk_slice], self.cut)
            distinct = pieces.distinct.to_numpy(zero_copy_only=False)
            batches = np.array_split(distinct, len(distinct) // PIECES_PER_MERGE + 1)
            piece_counts = np.concatenate(
                [self._count_pieces(batch) for batch in batches]
            )
            counts[chunk_slice] = row_sums(piece_counts[pieces.which], pieces.offsets)
        return counts

    def _count_pieces(self, pieces: np.ndarray) -> np.ndarray:
        normalise = str if self.normalizer is None else self.normalizer.normalize_str
        pre_tokenize = self.pre_tokenizer.pre_tokenize_str
        pre_tokens = []
        offsets = [0]
        added_token_counts = []
        for piece in pieces:
            text_parts = self.added_tokens.split(piece)
            pre_tokens += [
                word for part in text_parts for word, _ in pre_tokenize(normalise(part))
            ]
            offsets.append(len(pre_tokens))
            added_token_counts.append(len(text_parts) - 1)
        bpe_counts = row_sums(self.merges.count(pre_tokens), np.array(offsets))
        return bpe_counts + np.array(added_token_counts, np.int64)


def _is_plain_bpe(spec: dict) -> bool:
    """Check that the model merges bytes by rank alone and no merge enables a lower-ranked one."""
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        return False
    pending_merges = Counter(left + right for left, right in model["merges"])
    for left, right in model["merges"]:
        if pending_merges[left] or pending_merges[right]:
            return False
        pending_merges[left + right] -= 1
    return "ByteLevel" in json.dumps(spec["pre_tokenizer"])
