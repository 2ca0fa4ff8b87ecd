"""Column expressions for the catalog export's line fields and the group encoding.

Every field is matched only at the start of a line, so a title that mentions ``Id:``,
``ASIN:`` or ``discontinued product`` stays a title.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line prefixes of the export format; leading spaces are significant.
ID_PREFIX = "Id:"
KEY_PREFIX = "ASIN:"
TITLE_PREFIX = "  title: "
GROUP_PREFIX = "  group: "
RANK_PREFIX = "  salesrank:"
SIMILAR_PREFIX = "  similar: "
REVIEWS_PREFIX = "  reviews: "
DISCONTINUED_TEXT = "discontinued product"

# Group encoding: substrings tested in this order against the last word of the group name;
# the first match puts 5.0 in its slot of an 11-slot vector.
GROUP_SLOTS = [
    ("Book", 10),
    ("CE", 9),
    ("DVD", 8),
    ("Games", 7),
    ("Music", 6),
    ("None", 5),
    ("Product", 4),
    ("Sports", 3),
    ("Software", 2),
    ("Toy", 1),
    ("Video", 0),
]
GROUP_WIDTH = 11
HOT_VALUE = 5.0
RANK_SCALE = 100000.0


def clean_text(value: Column) -> Column:
    """Drop one trailing carriage return (CRLF exports).

    Filters on the text evaluate this once per condition, so lines without one skip the regular expression.
    """
    return F.when(value.contains("\r"), F.regexp_replace(value, "\r$", "")).otherwise(value)


def fold_of_file(file: Column) -> Column:
    """The ``k`` of a ``fold<k>/`` path component."""
    return F.regexp_extract(file, r"(?:^|/)fold(\d+)/", 1).try_cast("int")


def after(text: Column, prefix: str) -> Column:
    return F.substring(text, len(prefix) + 1, 1 << 30)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def record_number(text: Column) -> Column:
    return F.regexp_extract(text, r"^Id:\s*(\d+)", 1).try_cast("bigint")


def key_token(text: Column) -> Column:
    """Last whitespace-separated token after ``ASIN:``."""
    return blank_to_null(F.regexp_extract(after(text, KEY_PREFIX), r"(\S+)\s*$", 1))


def trimmed_value(text: Column, prefix: str) -> Column:
    return blank_to_null(F.trim(after(text, prefix)))


def rank_value(text: Column) -> Column:
    return F.trim(after(text, RANK_PREFIX)).try_cast("bigint")


def similar_tokens(text: Column) -> Column:
    return F.regexp_extract_all(after(text, SIMILAR_PREFIX), F.lit(r"(\S+)"), 1)


def declared_count(tokens: Column) -> Column:
    return F.get(tokens, F.lit(0)).try_cast("int")


def listed_ids(tokens: Column) -> Column:
    """Tokens after the declared count, in order."""
    return F.filter(tokens, lambda _x, i: i > 0)


def rating_value(text: Column) -> Column:
    return F.regexp_extract(text, r"(\S+)\s*$", 1).try_cast("double")


def is_discontinued_line(text: Column) -> Column:
    return F.trim(text) == DISCONTINUED_TEXT


def group_slot(product_group: Column) -> Column:
    """Slot of the group's last word, or null when no substring matches."""
    last_word = F.substring_index(product_group, " ", -1)
    expr = None
    for needle, slot in GROUP_SLOTS:
        cond = last_word.contains(needle)
        expr = F.when(cond, F.lit(slot)) if expr is None else expr.when(cond, F.lit(slot))
    return expr


def group_vector(slot: Column) -> Column:
    return F.array(*[F.when(slot == k, F.lit(HOT_VALUE)).otherwise(F.lit(0.0)) for k in range(GROUP_WIDTH)])
