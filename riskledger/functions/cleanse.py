"""Cleaning and parsing of dirty text columns.

Parsing is strict: text that is neither blank, a listed sentinel nor a valid
value fails the query, so a bad extract stops the load instead of silently
becoming NULL.  ``on_error="null"`` switches a
parser to ``try_cast`` for callers that quarantine bad rows instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskledger.schemas import MONEY


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _cast(c: Column, type_name: str, on_error: str) -> Column:
    """Casts text; unparseable text gives NULL (``on_error="null"``) or fails the query.

    Failing is explicit rather than left to the session's ANSI setting, so a
    bad value stops the load under any configuration.
    """
    if on_error == "null":
        return c.try_cast(type_name)
    if _ansi_session():
        # ANSI casts already fail on bad input, at no extra cost.
        return c.cast(type_name)
    parsed = c.try_cast(type_name)
    message = F.concat(F.lit(f"cannot parse as {type_name}: '"), c, F.lit("'"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def _ansi_session() -> bool:
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.ansi.enabled", "true").lower() == "true"


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or space-only text."""
    c = _c(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c: Column | str) -> Column:
    """Blank text becomes NULL; other text is kept untrimmed."""
    c = _c(c)
    return F.when(F.trim(c) != F.lit(""), c)


def cut(c: Column | str, width: int) -> Column:
    """Cuts text to at most ``width`` characters."""
    return F.substring(_c(c), 1, width)


def parse_date(c: Column | str, on_error: str = "fail") -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; blank gives NULL.

    Years alone, single-digit months and trailing text, which a plain cast
    accepts, count as unparseable.
    """
    text = F.trim(_c(c))
    parsed = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), text.try_cast("date"))
    if on_error == "null":
        return parsed
    message = F.concat(F.lit("cannot parse as date: '"), text, F.lit("'"))
    return F.when((text != F.lit("")) & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def _is_sentinel(c: Column, sentinels: Iterable[str]) -> Column:
    return F.upper(F.trim(c)).isin(list(sentinels))


def parse_int(c: Column | str, sentinels: Iterable[str] = ("",), on_error: str = "fail") -> Column:
    """Text to an integer; NULL, blank or a sentinel (any case, trimmed) gives NULL."""
    c = _c(c)
    return F.when(c.isNotNull() & ~_is_sentinel(c, sentinels), _cast(F.trim(c), "int", on_error))


def parse_truncated_int(
    c: Column | str, sentinels: Iterable[str] = ("",), on_error: str = "fail"
) -> Column:
    """Text to an integer with the fraction dropped (``72.9`` gives 72)."""
    c = _c(c)
    as_double = _cast(F.trim(c), "double", on_error)
    return F.when(c.isNotNull() & ~_is_sentinel(c, sentinels), as_double.cast("int"))


def parse_money(c: Column | str, sentinels: Iterable[str] = ("",), on_error: str = "fail") -> Column:
    """Text to ``decimal(15,2)``, rounding half up to cents."""
    c = _c(c)
    return F.when(
        c.isNotNull() & ~_is_sentinel(c, sentinels),
        _cast(F.trim(c), MONEY.simpleString(), on_error),
    )


def parse_flag(c: Column | str) -> Column:
    """1 only for the word TRUE (any case, trimmed); everything else gives 0."""
    return F.when(F.upper(F.trim(_c(c))) == F.lit("TRUE"), F.lit(1)).otherwise(F.lit(0))


def format_phone(c: Column | str) -> Column:
    """Formats a phone as ``(AAA) BBB-CCCC`` from its last ten characters.

    Spaces and ``- . + ( )`` are removed; shorter input is padded on the left
    with spaces, and each part is trimmed, so 7 digits give ``() 555-1234``.
    Letters are not validated.  Blank input gives NULL.
    """
    c = _c(c)
    digits = F.translate(c, " -.+()", "")
    padded = F.concat(F.repeat(F.lit(" "), F.greatest(F.lit(0), F.lit(10) - F.length(digits))), digits)
    last10 = F.substring(padded, -10, 10)
    area = F.trim(F.substring(last10, 1, 3))
    exchange = F.trim(F.substring(last10, 4, 3))
    line = F.trim(F.substring(last10, 7, 4))
    formatted = F.concat(F.lit("("), area, F.lit(") "), exchange, F.lit("-"), line)
    return F.when(~is_blank(c), formatted)


def sentence_case(c: Column | str) -> Column:
    """Trims, upper-cases the first character and lower-cases the rest."""
    t = F.trim(_c(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def normalize_state(c: Column | str) -> Column:
    """Trims and upper-cases a state code."""
    return F.upper(F.trim(_c(c)))


def normalize_zip(c: Column | str) -> Column:
    """Removes hyphens and spaces and keeps five characters; blank gives NULL."""
    c = _c(c)
    return F.when(~is_blank(c), F.substring(F.translate(c, "- ", ""), 1, 5))


def lag_days(start: Column | str, end: Column | str) -> Column:
    """Days from ``start`` to ``end``; negative when ``end`` comes first."""
    return F.datediff(_c(end), _c(start))


def flag_key_prefix(c: Column | str, prefix: str) -> Column:
    """``Y`` when the key starts with ``prefix``, else ``N`` (NULL too)."""
    return F.when(_c(c).startswith(prefix), F.lit("Y")).otherwise(F.lit("N"))


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, treating two NULLs as equal."""
    return ~a.eqNullSafe(b)


def tracked_changed(old: Mapping[str, Column], new: Mapping[str, Column], null_as: Mapping) -> Column:
    """True if any tracked column differs, after reading NULL as its default.

    ``null_as`` maps each tracked column to the value a NULL is read as, or
    to None to compare NULLs as they are (two NULLs are equal).
    """
    changed = F.lit(False)
    for name, default in null_as.items():
        a, b = old[name], new[name]
        if default is not None:
            a, b = F.coalesce(a, F.lit(default)), F.coalesce(b, F.lit(default))
        changed = changed | null_safe_differs(a, b)
    return changed


def unparseable_columns(
    columns: Sequence[str], date_columns: Iterable[str], money_columns: Iterable[str], sentinels: Iterable[str]
) -> Column:
    """Comma-joined names (in ``columns`` order) of values that would fail to parse.

    A date fails when it is neither blank nor a valid ISO date; an amount when
    it is neither NULL, a sentinel nor a decimal number.  Empty when the row
    parses cleanly.
    """
    dates, money, words = set(date_columns), set(money_columns), list(sentinels)
    checks = []
    for c in columns:
        if c in dates:
            bad = ~is_blank(c) & parse_date(c, "null").isNull()
        elif c in money:
            bad = F.col(c).isNotNull() & ~_is_sentinel(F.col(c), words) & parse_money(c, words, "null").isNull()
        else:
            continue
        checks.append(F.when(bad, F.lit(c)))
    return F.concat_ws(",", *checks)
