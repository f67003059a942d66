"""Convert texts to templates by replacing numbers, units and names with typed placeholders (slots).

"Anna walks 3 km" and "Omar walks 12 miles" both become "<name> walks <number> <unit>".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    col,
    concat,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    trim,
    when,
    xxhash64,
)

from pulsemart.llm.rows import alias_columns
from pulsemart.llm.vocabulary import NUMBER_WORDS, STOP_WORDS, UNITS

_UNIT_SIGN = r"[\p{Sc}%°]"
_KANA_OR_HAN = r"[\x{3040}-\x{30FF}\x{4E00}-\x{9FFF}]"

# Matches one kana or Han character (these scripts have no spaces), a word, a number or a unit symbol.
TOKEN = rf"{_KANA_OR_HAN}|[a-z\p{{L}}\p{{M}}]++|\d++(?:[.,]\d++)*+|{_UNIT_SIGN}"

# Regex for each placeholder. Any capitalised word other than a stop word counts as a name, so a
# passage gets the same template regardless of its position in a sentence.
_SLOTS = {
    "<number>": rf"\d[^ ]*+|(?i:{'|'.join(NUMBER_WORDS)})",
    "<unit>": rf"{_UNIT_SIGN}|(?<=> )(?i:(?:{'|'.join(UNITS)})s?)",
    "<name>": rf"(?=\p{{Lu}}\p{{Ll}})(?!(?iu:{'|'.join(sorted(STOP_WORDS))}) )[^ ]++",
}


def tokenize(text: Column) -> Column:
    """Extract words, numbers and unit symbols from a text, ignoring other punctuation."""
    return regexp_extract_all(text, lit(TOKEN), 0)


def to_template(tokens: Column) -> Column:
    """Replace each token with its placeholder, or lowercase it if none matches."""
    text = concat(lit(" "), array_join(tokens, " "), lit(" "))
    for placeholder, pattern in _SLOTS.items():
        text = regexp_replace(text, f" (?:{pattern})(?= )", f" {placeholder}")
    return split(trim(lower(text)), " ")


def template_windows(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``tokens`` into one row per sliding window for each of the given ``widths``.

    Each row has the other columns of ``df``, the window's ``position``, ``width`` and ``digest``,
    and the ``template`` and ``values`` of its tokens. A window of mostly slots could match any
    numeric table or list of names, so it is hashed by its values. If it also contains a literal
    word, a second row is emitted, hashed by its template and flagged as ``loose``.
    """
    passthrough_cols = df.drop("tokens").columns
    offsets = range(max(widths))
    shifted_arrays = [
        F.slice(source, offset + 1, size("tokens")).alias(f"{source}_{offset}")
        for source in ("template", "tokens")
        for offset in offsets
    ]
    windows_df = df.withColumn("template", to_template(col("tokens"))).select(
        *passthrough_cols,
        posexplode(arrays_zip(*shifted_arrays)).alias("position", "window"),
    )
    template = [col("window")[f"template_{offset}"] for offset in offsets]
    values = [col("window")[f"tokens_{offset}"] for offset in offsets]

    def build_window_struct(width: int) -> Column:
        n_slots = sum(is_slot(token).cast("int") for token in template[:width])
        digest = when(values[width - 1].isNotNull(), xxhash64(*template[:width]))
        return struct(
            *alias_columns({"width": lit(width), "digest": digest, "n_slots": n_slots})
        )

    hashed_df = windows_df.select(
        *passthrough_cols,
        "position",
        "window",
        inline(array(*map(build_window_struct, widths))),
    ).where(col("digest").isNotNull())

    is_mostly_slots = 2 * col("n_slots") > col("width")
    needs_loose_row = is_mostly_slots & (col("n_slots") < col("width"))
    loose = explode(when(needs_loose_row, lit([False, True])).otherwise(lit([False])))
    values_digest = xxhash64(
        *(when(col("width") > i, lower(values[i])) for i in offsets)
    )
    digest = when(is_mostly_slots & ~col("loose"), values_digest).otherwise(
        col("digest")
    )
    return hashed_df.withColumn("loose", loose).select(
        *passthrough_cols,
        *("position", "width", "loose"),
        *alias_columns(
            {"digest": digest, "template": array(*template), "values": array(*values)}
        ),
    )


def is_slot(token: Column) -> Column:
    """Check whether a template token is a placeholder."""
    return token.startswith("<")
