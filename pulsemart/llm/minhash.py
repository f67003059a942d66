"""Shingling, MinHash signatures, LSH banding and pairwise comparison within a tile."""

from collections.abc import Iterator
from itertools import accumulate, pairwise
from math import ceil, exp, lgamma, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from pulsemart.llm.batches import lengths_to_offsets, slice_by_bytes
from pulsemart.llm.words import MAX_CHUNK_BYTES, Words, mix64

SKETCH_SCHEMA = "struct<n_shingles:bigint,digest:binary,bands:array<bigint>>"
PROFILE_SCHEMA = "struct<shingles:array<bigint>,signature:binary>"
EDGE_SCHEMA = "node bigint, parent bigint"

# Sized so that one pass over all hash functions fits in the CPU cache.
_SHINGLES_PER_PASS = 256


class MinHash:
    """MinHash LSH for finding texts with a Jaccard similarity of at least ``percent`` percent.

    Shingles are n-grams of ``shingle_words`` words, split on ASCII whitespace and ASCII-lowercased.
    A shorter text forms a single shingle. A text with no words has no shingles and never matches.

    Signatures use enough bands of ``band_rows`` hashes that a pair at the threshold shares no band
    with probability below ``miss_rate``. The signature check adds up to a tenth of that rate. False
    negatives are far rarer above the threshold, and pairs below it are never linked.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        percent: int = 80,
        band_rows: int = 6,
        miss_rate: float = 1e-6,
        seed: int = 0,
    ) -> None:
        if not (
            shingle_words > 0
            and band_rows > 0
            and 0 < percent < 100
            and 0 < miss_rate < 1
        ):
            raise ValueError(
                "sizes must be positive, and percent and miss rate proper fractions"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        self.n_bands = ceil(log(miss_rate) / log(1 - (percent / 100) ** band_rows))
        n_hashes = self.n_bands * band_rows
        self.min_agreement = _binomial_quantile(n_hashes, percent / 100, miss_rate / 10)
        coefficients = np.random.default_rng(seed).integers(
            2**64, size=(3, n_hashes), dtype=np.uint64
        )
        self._factors, self._summands, self._band_weights = coefficients

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as 64-bit hashes in ascending order."""
        for chunk in slice_by_bytes(texts, MAX_CHUNK_BYTES):
            words = Words.of(texts[chunk], pc.ascii_lower)
            starts = np.arange(len(words.hashes))
            text_ends = np.repeat(words.offsets[1:], np.diff(words.offsets))
            digests = words.digests(
                starts, np.minimum(starts + self.shingle_words, text_ends)
            )
            for start, end in pairwise(words.offsets.tolist()):
                n_shingles = max(
                    end - start - self.shingle_words + 1, min(end - start, 1)
                )
                shingles = np.sort(digests[start : start + n_shingles])
                yield np.concatenate(
                    [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
                )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute a shingle set's MinHash signature using multiply-add-shift universal hashing."""
        keys = shingles[:, None] & np.uint64(2**32 - 1)
        min_hashes = np.full(len(self._factors), 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_PASS):
            hashes = keys[start : start + _SHINGLES_PER_PASS] * self._factors
            hashes += self._summands
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(np.uint32)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's shingle count, 128-bit set digest and band keys (``SKETCH_SCHEMA``)."""
        sizes, digests = [], []
        signatures = np.empty((len(texts), len(self._factors)), np.uint32)
        for row, shingles in enumerate(self.shingle_sets(texts)):
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles.tobytes()))
            signatures[row] = self.signature(shingles)
        weighted = (signatures * self._band_weights).reshape(
            len(texts), self.n_bands, -1
        )
        band_keys = mix64(weighted.sum(axis=2)).view(np.int64).ravel()
        bands = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * self.n_bands, band_keys
        )
        columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), bands]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "bands"])

    def profile(self, texts: pa.Array) -> pa.Array:
        """Return each text's full shingle set and signature (``PROFILE_SCHEMA``)."""
        shingle_sets = list(self.shingle_sets(texts))
        signatures = pa.array(
            [self.signature(s).tobytes() for s in shingle_sets], pa.binary()
        )
        offsets = lengths_to_offsets([len(s) for s in shingle_sets])
        shingles = pa.ListArray.from_arrays(
            offsets, np.concatenate(shingle_sets).view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [shingles, signatures], ["shingles", "signature"]
        )

    def rare_shingles(
        self, shingle_sets: pa.ListArray, common_shingles: pa.Array
    ) -> pa.Array:
        """Return the rarest shingles of each set for prefix filtering.

        Similar sets share at least ``percent`` percent of their shingles, so their prefixes under a
        global ordering must overlap (Bayardo, Ma and Srikant, 2007). ``common_shingles`` are dropped
        first, in reverse order, so texts that share only boilerplate keep none of it.
        """
        shingles = shingle_sets.flatten().to_numpy()
        frequency_ranks = (
            pc.index_in(shingles, common_shingles).fill_null(-1).to_numpy()
        )
        prefixes = []
        for start, end in pairwise(
            lengths_to_offsets(shingle_sets.value_lengths().to_numpy()).tolist()
        ):
            order = start + np.lexsort(
                (shingles[start:end], frequency_ranks[start:end])
            )
            prefixes.append(
                shingles[order[: (end - start) * (100 - self.percent) // 100 + 1]]
            )
        return pa.array(prefixes, pa.list_(pa.int64()))

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges (``EDGE_SCHEMA``) connecting the ``label`` values of similar profiles.

        Pairs that are already connected are skipped. The rest are filtered by signature and then
        verified by exact Jaccard similarity. There are always fewer edges than profiles.
        """
        initial_labels = tile["label"].to_numpy()
        labels = initial_labels.copy()
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint32)
        signatures = signatures.reshape(len(labels), -1)
        shingle_sets = _ShingleSets(tile["shingles"].combine_chunks())
        for row in range(len(labels) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            agreement = np.count_nonzero(
                signatures[candidates] == signatures[row], axis=1
            )
            candidates = candidates[agreement >= self.min_agreement]
            if len(candidates):
                n_shared = shingle_sets.overlaps(row, candidates)
                n_union = (
                    shingle_sets.sizes[row] + shingle_sets.sizes[candidates] - n_shared
                )
                labels_to_merge = labels[
                    np.append(candidates[100 * n_shared >= self.percent * n_union], row)
                ]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        changed = labels != initial_labels
        return pa.table({"node": initial_labels[changed], "parent": labels[changed]})


class _ShingleSets:
    """Non-empty shingle sets, dictionary-encoded so that membership tests are array lookups."""

    def __init__(self, shingle_sets: pa.ListArray) -> None:
        self.sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
        encoded = shingle_sets.flatten().dictionary_encode()
        self._members = np.split(encoded.indices.to_numpy(), np.cumsum(self.sizes)[:-1])
        self._marked = np.zeros(len(encoded.dictionary), bool)

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        self._marked[self._members[row]] = True
        is_shared = self._marked[
            np.concatenate([self._members[idx] for idx in candidates.tolist()])
        ]
        self._marked[self._members[row]] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


def _binomial_quantile(trials: int, p: float, tail_prob: float) -> int:
    """Return the largest ``k`` with ``P(X < k) <= tail_prob`` for ``X ~ Binomial(trials, p)``."""

    def pmf(k: int) -> float:
        log_comb = lgamma(trials + 1) - lgamma(k + 1) - lgamma(trials - k + 1)
        return exp(log_comb + k * log(p) + (trials - k) * log(1 - p))

    return sum(cdf <= tail_prob for cdf in accumulate(map(pmf, range(trials))))
