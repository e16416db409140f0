"""Scalar column builders.

All of them compose Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "||"

# ASCII white space collapsed by ``norm``: space, tab, LF, CR, FF, VT.
_ASCII_SPACE_RUN = "[ \\t\\n\\r\\f\\u000B]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: str | Column) -> Column:
    """Lower-case hex SHA-256 of the parts joined by '||', NULL parts skipped."""
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *[col(p).cast("string") for p in parts]), 256)


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces only (tabs are kept)."""
    return F.trim(col(c))


def is_blank(c: str | Column) -> Column:
    """NULL or empty after trimming spaces."""
    return col(c).isNull() | (F.trim(col(c)) == "")


def norm(c: str | Column) -> Column:
    """Lower-case, collapse runs of ASCII white space to one space, trim."""
    return F.trim(F.regexp_replace(F.lower(col(c)), _ASCII_SPACE_RUN, " "))


def slug_name(c: str | Column) -> Column:
    """Topic slug to a matchable name: drop one leading 'topic_', '_' to ' ', norm."""
    return norm(F.translate(F.regexp_replace(col(c), "^topic_", ""), "_", " "))


def epoch_seconds(c: str | Column) -> Column:
    """Whole epoch seconds of a timestamp (sub-second part truncated)."""
    return F.unix_seconds(col(c))


def epoch_micros(c: str | Column) -> Column:
    return F.unix_micros(col(c))


def round_half_up(c: str | Column, places: int) -> Column:
    """Half-up rounding of a double on its shortest decimal form."""
    return F.round(col(c).cast("double"), places)


def round_decimal(c: Column, places: int, precision: int = 20, scale: int = 8) -> Column:
    """Half-up rounding in exact decimal arithmetic, returned as double."""
    return F.round(c.cast(f"decimal({precision},{scale})"), places).cast("double")


def iso_utc_micros(c: str | Column) -> Column:
    """ISO-8601 UTC text with microseconds, e.g. 2025-09-01T10:00:00.000000Z."""
    return F.date_format(col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def parse_iso_timestamp(c: str | Column) -> Column:
    """ISO-8601 text to a timestamp, NULL when it does not parse."""
    return F.try_to_timestamp(col(c))


def parse_calendar_date(c: str | Column) -> Column:
    """Strict yyyy-MM-dd text to a date; any other form or no real date gives NULL."""
    text = col(c)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def title_case_words(c: str | Column) -> Column:
    """Each space-separated word: first letter upper-case, the rest lower-case."""
    return F.initcap(col(c))


def weighted_mean(pairs: list[tuple[Column, float]]) -> Column:
    """Sum of w*v over non-NULL v divided by the sum of their weights; NULL if none."""
    num = reduce(lambda a, b: a + b,
                 [F.coalesce(v * F.lit(w), F.lit(0.0)) for v, w in pairs])
    den = reduce(lambda a, b: a + b,
                 [F.when(v.isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for v, w in pairs])
    return F.when(den > 0, num / den)


def null_last_key(c: str | Column) -> Column:
    """Sort helper: false for values, true for NULL, so NULLs order last."""
    return col(c).isNull()


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator > 0, numerator.cast("double") / denominator)


def row_fingerprint(columns: list[str], types: dict[str, str]) -> Column:
    """SHA-256 of a row's exact content: NULLs kept explicit, timestamps to the
    microsecond, strings as-is, encoded as JSON so no two rows collide by layout."""
    parts = []
    for c in columns:
        value = F.unix_micros(F.col(c)) if types[c] == "timestamp" else F.col(c)
        parts.append(value.alias(c))
    return F.sha2(F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}), 256)
