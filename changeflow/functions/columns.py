"""Column expressions shared by the operators: change keys, type names, UTC calendars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Change-operation codes and the event type names the JSON feed uses for them.
OP_TYPE_NAMES = {"r": "read", "c": "insert", "u": "update", "d": "delete",
                 "t": "truncate", "m": "message"}
ROW_OPS = ["r", "c", "u", "d"]


def change_key(field: str, op: str = "op", before: str = "before", after: str = "after") -> Column:
    """Key of the row a change touches: from the after image, or from the
    before image for a delete."""
    return F.when(F.col(op) == "d", F.col(before)[field]).otherwise(F.col(after)[field])


def op_type_name(op: Column) -> Column:
    """Map an operation code to its event type name (NULL when unknown)."""
    expr = None
    for code, name in OP_TYPE_NAMES.items():
        expr = (F.when(op == code, F.lit(name)) if expr is None
                else expr.when(op == code, F.lit(name)))
    return expr


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """An instant truncated to its UTC hour, independent of the session time zone."""
    return F.timestamp_micros(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def instant(text: str) -> Column:
    """A TIMESTAMP literal for a UTC wall-clock text such as '2026-03-15 12:00:00'."""
    import datetime as _dt
    value = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def instant_micros(text: str) -> int:
    import datetime as _dt
    value = _dt.datetime.fromisoformat(text).replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (value - epoch) // _dt.timedelta(microseconds=1)


def nulls_equal_all(pairs) -> Column:
    """True when every (left, right) column pair is equal, NULLs equal to each other."""
    cond = F.lit(True)
    for left, right in pairs:
        cond = cond & left.eqNullSafe(right)
    return cond


def same_mark(columns: list[Column]) -> Column:
    """16 bytes of a SHA-256 that stand for the exact values of all columns; a NULL differs from every value."""
    texts = [c.cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.substring(F.unhex(F.sha2(F.concat(*sized).cast("binary"), 256)), 1, 16)
