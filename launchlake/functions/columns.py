"""Column-level rules: text limits, ISO-8601 dates, case swap, rounding."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of a core, launch pad or landing pad status.
STATUSES = ("active", "retired", "destroyed", "unknown")
# Allowed landing types: autonomous spaceport drone ship, return to launch site.
LANDING_TYPES = ("asds", "rtls")

# ISO-8601 date or date-time, optionally with a zone suffix that is dropped.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso(c: str | Column) -> Column:
    """ISO-8601 text as a timestamp without zone; the zone suffix is dropped
    without shifting. Null when the text is null, malformed or an impossible
    date."""
    c = col(c)
    local = F.regexp_replace(c, ZONE_SUFFIX, "")
    return F.when(c.rlike(ISO_8601), local.try_cast("timestamp_ntz"))


def unparseable(c: str | Column) -> Column:
    """True for non-null text that is not a valid ISO-8601 date."""
    c = col(c)
    return c.isNotNull() & parse_iso(c).isNull()


def too_long(c: str | Column, limit: int) -> Column:
    """A varchar(limit) value is refused when it is longer than the limit
    after trailing spaces are removed; null counts as fitting."""
    return F.length(F.rtrim(col(c))) > limit


def cut(c: str | Column, limit: int) -> Column:
    """The stored form of an accepted varchar(limit) value: excess trailing
    spaces beyond the limit are cut."""
    return F.substring(col(c), 1, limit)


def swap_case(c: str | Column) -> Column:
    """Every letter's case swapped, other characters unchanged."""
    chars = F.split(col(c), "")
    swapped = F.transform(chars, lambda ch: F.when(ch == F.upper(ch), F.lower(ch)).otherwise(F.upper(ch)))
    return F.when(col(c).isNotNull(), F.array_join(swapped, ""))


def round_even(c: str | Column) -> Column:
    """Round to a whole number, halves to even, as a bigint."""
    return F.bround(col(c), 0).cast("bigint")


def ts_literal(value: str | datetime) -> Column:
    """A timestamp-without-zone literal (no session time zone involved)."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def shift_days(value: str | datetime, days: int) -> str:
    """``value`` moved by ``days`` days, as timestamp text."""
    ts = value if isinstance(value, datetime) else datetime.fromisoformat(value)
    return (ts + timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S.%f")


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Reason of the first failing check, null when every check passes."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for reason, cond in checks])


def within_dates(
    df, column: str, after: str | None = None, before: str | None = None, inclusive_after: bool = False
):
    """Rows of ``df`` with ``column`` later than ``after`` (or at it when
    ``inclusive_after``) and strictly earlier than ``before``. When the table
    is stored partitioned by the year of that column, the matching year
    predicate is added so that whole partitions are pruned."""
    from launchlake.schemas import PARTITIONED

    cond = F.lit(True)
    year_col = next((p for p, d in PARTITIONED.values() if d == column and p in df.columns), None)
    if after is not None:
        lit = ts_literal(after)
        cond = cond & ((F.col(column) >= lit) if inclusive_after else (F.col(column) > lit))
        if year_col:
            cond = cond & (F.col(year_col) >= datetime.fromisoformat(after).year)
    if before is not None:
        cond = cond & (F.col(column) < ts_literal(before))
        if year_col:
            cond = cond & (F.col(year_col) <= datetime.fromisoformat(before).year)
    return df.where(cond)
