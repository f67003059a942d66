"""Split texts at guaranteed token boundaries so that each distinct word is tokenized only once.

The supported pre-tokenizers use no lookbehind, and use lookahead only from whitespace. They always
split between a visible character and whitespace, after a single newline, and between a letter and a
digit or punctuation. Concatenating the tokens of a text's pieces therefore gives the text's tokens.
"""

import json
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pulsemart.llm.batches import to_utf8_buffer, dictionary_encode_parts

# Larger chunks have a lower ratio of distinct pieces but use more memory.
MAX_CHUNK_BYTES = 10 * 2**20

# Split pattern for BPE vocabularies that drop whitespace and use end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer steps of the two tokenizer families that support splitting.
_BYTE_STEPS = [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]


@dataclass(frozen=True)
class Pieces:
    """Dictionary-encoded pieces. Text ``i`` has indices ``which[offsets[i] : offsets[i + 1]]``."""

    distinct: pa.Array
    which: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, split: bool) -> "Pieces":
        """Split texts at safe boundaries. If ``split`` is false, each text is a single piece."""
        data, text_offsets = to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if split:
            is_boundary[2:-1] = _safe_split_points(data[:-2], data[1:-1], data[2:])
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        distinct, indices = dictionary_encode_parts(data, offsets)
        return cls(distinct, indices, np.searchsorted(offsets, text_offsets))


def _safe_split_points(
    second_last: np.ndarray, last: np.ndarray, following: np.ndarray
) -> np.ndarray:
    # Two-byte characters from U+00C0 include accented, Greek and Cyrillic letters but no spaces.
    is_visible = _in_char_range(last, "!", "~") | _in_char_range(
        second_last, "\xc3", "\xdf"
    )
    can_split = is_visible & ((following == ord(" ")) | (following == ord("\n")))
    # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
    is_letter = _in_char_range(last | 0x20, "a", "z") | (
        (second_last == 0xC3) & (last | 0x20 != 0xB7)
    )
    can_split |= is_letter & _in_char_range(following, "!", "@")
    is_single_newline = _in_char_range(second_last, "!", "~") & (last == ord("\n"))
    can_split |= is_single_newline & (
        _in_char_range(following, "!", "~") | (following == 0xC3)
    )
    return can_split


def _in_char_range(values: np.ndarray, low: str, high: str) -> np.ndarray:
    return (values >= ord(low)) & (values <= ord(high))


def has_plain_added_tokens(tokenizer: Tokenizer) -> bool:
    """Return whether all added tokens are matched literally, regardless of surrounding text."""
    return not any(
        token.normalized or token.single_word or token.lstrip or token.rstrip
        for token in tokenizer.get_added_tokens_decoder().values()
    )


def supports_splitting(tokenizer: Tokenizer) -> bool:
    """Return whether tokenizing piece by piece is known to match tokenizing the whole text."""
    spec = json.loads(tokenizer.to_str())
    steps = [
        *_pipeline_steps(spec["normalizer"]),
        *_pipeline_steps(spec["pre_tokenizer"]),
    ]
    return (
        steps in (_BYTE_STEPS, _WORD_STEPS)
        and has_plain_added_tokens(tokenizer)
        and not any(
            re.search(r"\s|\w[!-@]", token["content"]) for token in spec["added_tokens"]
        )
    )


def _pipeline_steps(stage: dict | None) -> list[dict]:
    steps = (
        (stage.get("normalizers") or stage.get("pretokenizers") or [stage])
        if stage
        else []
    )
    return [{key: step[key] for key in step if key != "trim_offsets"} for step in steps]
