"""Compute 64-bit hashes of words and word spans for a batch of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from pulsemart.llm.batches import to_utf8_buffer, dictionary_encode_parts

# Hashing uses about 20 bytes of memory per byte of text.
MAX_CHUNK_BYTES = 2 * 2**20

_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """Hashed words for a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into the concatenated texts.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalise: Callable[[pa.Array], pa.Array]) -> "Words":
        """Split texts on ASCII whitespace. Each distinct word is normalised and hashed once."""
        data, text_offsets = to_utf8_buffer(texts)
        is_word_byte = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

        distinct_words, indices = dictionary_encode_parts(
            data, np.append(starts, len(data))
        )
        normalised = normalise(pc.ascii_rtrim_whitespace(distinct_words)).cast(
            pa.large_binary()
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, normalised.to_numpy(False)),
            np.uint64,
            len(normalised),
        )
        return cls(hashes[indices], starts, ends, np.searchsorted(starts, text_offsets))

    def digests(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit digest of each word span ``[start, stop)``.

        Uses a polynomial rolling hash over the word hashes, so each span needs only two prefix sums.
        """
        n_words = len(self.hashes)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(n_words, _BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(np.full(n_words + 1, _INVERSE_BASE, np.uint64))
        return mix64((prefix_sums[stop] - prefix_sums[start]) * inverse_powers[start])

    def checksums(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return a 32-bit checksum of each word span, independent of its polynomial digest."""
        hashes = memoryview(self.hashes)
        spans = map(hashes.__getitem__, map(slice, start.tolist(), stop.tolist()))
        return np.fromiter(map(xxh32_intdigest, spans), np.uint32, len(start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
