"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ba de fi go ku la me ni po ru sa te vé zü".split()
FUNCTION_WORDS = "the of and to in".split()

# Names that collide with the operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    *(
        "row",
        "doc",
        "key",
        "node",
        "digest",
        "rank",
        "start",
        "SIZE",
        "count",
        "tokens",
        "part",
    ),
    *(
        "partition",
        "spans",
        "edit",
        "dice",
        "rate",
        "features",
        "label",
        "host",
        "_metadata",
    ),
    *("n_tokens", "shard", "item_id", "own:text", "a.b", "c` d"),
)


def generate_text(seed: object, n_words: int) -> str:
    """Generate prose-like text that shares no passage with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if i % 4 == 0
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for i in range(n_words)
    )


def replace_words(text: str, seed: object, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = rng.choice(SYLLABLES)
    return " ".join(words)


QUESTION = generate_text("question", 30)
LONG_TEXT = "\n".join(generate_text(f"line {i}", 100) for i in range(300))

# doc_id, text, lang, source
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 80), "en", "src0"),
    (1, generate_text(1, 80), "en", "src0"),
    (2, generate_text(1, 80), None, None),
    (3, replace_words(generate_text(1, 80), 3, 1), "en", "src1"),
    (4, generate_text(4, 60), "en", "src1"),
    (4, generate_text(5, 60), "fr", "src2"),
    (None, generate_text(6, 70), "en", "src0"),
    (None, generate_text(4, 60), "en", ""),
    (None, None, None, None),
    (7, None, "en", "src0"),
    (8, "", "en", "src0"),
    (9, "", "en", "src0"),
    (10, " \t\r\n\x0b\x0c ", "en", "src3"),
    (11, "Two words", "en", "src3"),
    (12, "TWO \n WORDS", "en", "src3"),
    (
        13,
        "É 😀 a\u00a0b \u2003 İß ΣΑΣ e\u0301 漢字 \x00 <|endoftext|> it's 3.5%",
        "en",
        "src3",
    ),
    (14, "a b c d e a b c d e f\n\n a\n a\n#*$ <b>", "en", "src3"),
    (15, f"{generate_text(15, 20)} {QUESTION} {generate_text(16, 20)}", "en", "src0"),
    (-(2**62), LONG_TEXT, "en", "src0"),
    (2**62, "a" * 50_001, "en", "src0"),
]


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def assert_columns_preserved(
    result_df: DataFrame, input_df: DataFrame, added_cols: list[str]
) -> None:
    """Assert that ``result_df`` has ``added_cols`` and preserves all other input columns."""
    preserved_cols = [
        name for name in input_df.columns if name.lower() not in added_cols
    ]
    assert sorted(result_df.columns) == sorted([*preserved_cols, *added_cols])
    rows = result_df.collect()
    assert rows
    assert all(
        row[name] == name
        for row in rows
        for name in preserved_cols
        if name in CLASHING_NAMES
    )
