"""Display labels for user attributes in the mart and the reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

UNKNOWN = "unknown"

# The mart's age groups, mapped to their inclusive upper bounds. The first starts above 0.
AGE_GROUPS = {
    "До 18": 18,
    "18-25": 25,
    "25-35": 35,
    "35-45": 45,
    "45-55": 55,
    "55+": 100,
}

# Labels for the known gender codes in the logs.
GENDERS = {1: "male", 0: "female"}


def map_lookup(key: Column | str, mapping: Mapping[object, object]) -> Column:
    """Return the literal or column in ``mapping`` for each row's ``key``, or null if absent."""
    key_col = col(key) if isinstance(key, str) else key
    return coalesce(*[when(key_col == k, v) for k, v in mapping.items()])


def age_group(age: Column) -> Column:
    """Return the age group label, or null if the age is out of range."""
    label = when(age <= 0, lit(None))
    for name, max_age in AGE_GROUPS.items():
        label = label.when(age <= max_age, name)
    return label


def gender_label(code: Column) -> Column:
    """Map a gender code to its label. Unmapped codes are cast to string, and null stays null."""
    return coalesce(map_lookup(code, GENDERS), code.cast("string"))


def or_unknown(label: Column | str) -> Column:
    """Replace a null label with ``unknown``."""
    return coalesce(label, lit(UNKNOWN))
