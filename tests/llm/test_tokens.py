"""Test token counts and token stores against the tokenizers library run on unsplit texts."""

import json
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pulsemart.llm.pieces import supports_splitting
from pulsemart.llm.queries import stored_tokens, table, token_counts, tokenizer_file
from pulsemart.llm.token_counts import TokenCounter, count_tokens
from pulsemart.llm.token_files import (
    TokenStoreLayout,
    encode,
    read_token_range,
    read_tokens,
    write_tokens,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents_df,
    generate_text,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

FRAGMENTS = [
    *"aaé.,'s!1 \n\t\r\u00a0\u0085\u2003\u3000\u0301Σİßдª×÷=\u0338漢😀\x00\x1c",
    *(
        "the",
        " The",
        "  ",
        "'ll",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def tools(name: str) -> tuple[Tokenizer, TokenCounter]:
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    assert supports_splitting(tokenizer)
    return tokenizer, TokenCounter(tokenizer)


def encode_text(text: str | None, name: str) -> list[int]:
    return tools(name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=700, deadline=None, database=None, derandomize=True)
@given(TEXTS)
def test_token_counts_and_ids_match_reference_tokenizer(name, texts):
    tokenizer, counter = tools(name)
    expected = [encode_text(text, name) for text in texts]
    assert counter.count(pa.array(texts)).tolist() == [len(ids) for ids in expected]
    encoded = encode(tokenizer, pa.array(texts), end_id=0, cut=True)
    assert encoded.to_pylist() == [[*ids, 0] for ids in expected]


def test_unsupported_pre_tokenizer_falls_back_to_unsplit_texts():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    assert not supports_splitting(tokenizer)
    texts = pa.array(["One, two.\nThree"])
    ids = tokenizer.encode(texts[0].as_py()).ids
    assert encode(tokenizer, texts, end_id=9, cut=False).to_pylist() == [[*ids, 9]]
    assert TokenCounter(tokenizer).count(texts).tolist() == [len(ids)]


def test_rejects_out_of_order_bpe_merges():
    spec = json.loads(tools(BYTE_BPE)[0].to_str())
    spec["model"]["merges"].reverse()
    with pytest.raises(ValueError, match="plain"):
        TokenCounter(Tokenizer.from_str(json.dumps(spec)))


def test_counts_tokens_in_edge_case_documents(odd_docs):
    counts_df = count_tokens(odd_docs, tokenizer_file(WORD_BPE))
    assert_columns_preserved(counts_df, odd_docs, ["n_tokens"])
    assert all(
        row.n_tokens == len(encode_text(row.text, WORD_BPE))
        for row in counts_df.collect()
    )


def test_token_queries_match_reference_tokenizer(spark, small_data):
    docs = sorted(table(spark, small_data, "documents").collect())
    counts = [
        (d.doc_id, len(d.text.encode()), len(encode_text(d.text, WORD_BPE)))
        for d in docs
    ]
    assert sorted(token_counts(spark, small_data).collect()) == [
        (*c, c[2] > 2048) for c in counts
    ]

    expected, start = [], 0
    for doc in docs:
        ids = np.array([*encode_text(doc.text, BYTE_BPE), 0], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_tokens(spark, small_data).collect()) == expected


def test_token_store_round_trips_edge_case_documents(spark, odd_docs, tmp_path):
    write_tokens(
        odd_docs,
        str(tmp_path),
        tokenizer_file(BYTE_BPE),
        7,
        ["part", "start", "source"],
    )
    rows = sorted(read_tokens(spark, str(tmp_path)).collect(), key=_get_start_offset)
    start = 0
    actual = []
    for row in rows:
        assert (row.start, row.n_tokens, row.ids[-1]) == (start, len(row.ids), 7)
        text = tools(BYTE_BPE)[0].decode(row.ids[:-1], skip_special_tokens=False)
        actual.append((row.doc_id, text, *row.metadata))
        start += row.n_tokens
    expected = [
        (i, text or "", "part", "start", source)
        for i, text, _, source in EDGE_CASE_DOCUMENTS
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert [row.doc_id for row in rows[:6]] == [None, None, None, -(2**62), 1, 1]


def _get_start_offset(row) -> int:
    return row.start


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_layout_supports_range_reads(
    spark, tmp_path, capsys, encoding, stored_as
):
    texts = [generate_text(i, 100) for i in range(400)]
    layout = TokenStoreLayout(
        encoding, row_group_bytes=32_768, page_bytes=4096, page_rows=16
    )
    write_tokens(
        make_documents_df(spark, texts),
        str(tmp_path),
        tokenizer_file(BYTE_BPE),
        0,
        (),
        layout,
    )

    footers = [pq.read_metadata(file) for file in tmp_path.glob("documents/*.parquet")]
    assert sum(footer.num_row_groups for footer in footers) > len(footers)
    chunks = [footers[0].row_group(0).column(i) for i in range(footers[0].num_columns)]
    assert all(chunk.has_column_index and chunk.has_offset_index for chunk in chunks)
    assert (
        "DELTA_BINARY_PACKED" in chunks[0].encodings
        and stored_as in chunks[-1].encodings
    )

    all_tokens = [
        token for text in texts for token in [*encode_text(text, BYTE_BPE), 0]
    ]
    for start, stop in [
        (0, 1),
        (9, 9),
        (len(all_tokens) - 5, len(all_tokens) + 5),
        (30_000, 31_234),
    ]:
        range_df = read_token_range(spark, str(tmp_path), start, stop)
        rows = sorted(range_df.collect(), key=_get_start_offset)
        assert [token for row in rows for token in row.ids] == all_tokens[start:stop]
    range_df.explain("formatted")
    assert "GreaterThan(end_in_part" in capsys.readouterr().out
