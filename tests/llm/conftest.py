"""Fixtures for data directories and DataFrames of edge-case documents."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pulsemart.llm.queries import table
from tests.llm.corpus import CLASHING_NAMES, LONG_TEXT, EDGE_CASE_DOCUMENTS, QUESTION

TABLES = {
    "documents": (("doc_id", "text", "lang", "source"), EDGE_CASE_DOCUMENTS),
    "benchmark": (
        ("item_id", "text"),
        [(5, QUESTION), (5, QUESTION), (None, None), (6, ""), (7, "Two words")],
    ),
    "pages": (
        ("page_id", "url", "html"),
        [
            (1, "https://Example.com/en/1", "<p>One &amp; all"),
            (1, "https://Example.com/en/1", "<p>One &amp; all"),
            (None, None, None),
            (2, "", ""),
            (
                3,
                "http://long.net/" + "ab/" * 20_000,
                f"<article><p>{LONG_TEXT}</article>",
            ),
        ],
    ),
}


def _write_tables(data_dir: Path, with_rows: bool) -> str:
    for name, ((id_col, *string_cols), rows) in TABLES.items():
        schema = pa.schema(
            {id_col: pa.int64()} | dict.fromkeys(string_cols, pa.string())
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows if with_rows
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory with null, empty, very long, tied and duplicate rows."""
    return _write_tables(tmp_path_factory.mktemp("odd_corpus"), with_rows=True)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty_corpus"), with_rows=False)


def _with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


@pytest.fixture
def odd_docs(spark, odd_corpus) -> DataFrame:
    """Return the edge-case documents plus ``CLASHING_NAMES`` columns, each holding its own name."""
    return _with_clashing_columns(table(spark, odd_corpus, "documents"))


@pytest.fixture
def odd_pages(spark, odd_corpus) -> DataFrame:
    return _with_clashing_columns(table(spark, odd_corpus, "pages"))
