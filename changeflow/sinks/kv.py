"""Delivering a changelog to a key-value store.

``kv_operations`` validates the options once, before any work starts, and
turns the changelog into what the store has to hold, reduced per key inside
the batch (the last write of a key or hash field is the only one that
matters; set members are distinct).  ``kv_sink`` issues the calls from the
executors through one client per task, made by a caller-supplied factory, so
no store data passes through the Spark driver.

No two calls of a batch touch the same string, hash field or set member, so
their order does not matter and the calls of one large key are spread over all
tasks.  Only the expiry depends on the others: it is set once per key, after
every write has finished.
"""

from __future__ import annotations

from typing import Callable, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions.templates import as_text, check_template, render
from changeflow.operators.kv import _guard_nulls, kv_writes

MODES = ("set", "hash", "sadd", "zadd")


class KeyValueClient(Protocol):
    def delete(self, key: str) -> None: ...
    def set(self, key: str, value: str) -> None: ...
    def hset(self, key: str, mapping: dict[str, str]) -> None: ...
    def hdel(self, key: str, field: str) -> None: ...
    def sadd(self, key: str, member: str) -> None: ...
    def expire(self, key: str, seconds: int) -> None: ...
    def close(self) -> None: ...


def normalize_mode(mode: str) -> str:
    """Mode names are case-insensitive; unknown modes are rejected."""
    name = (mode or "").strip().lower()
    if name not in MODES:
        raise ValueError(f"unknown key-value mode {mode!r}; expected one of {MODES}")
    return name


def kv_operations(changelog: DataFrame, mode: str, key: str, field: str | None = None,
                  values: str | list[str] | None = None, expire_seconds: int | None = None,
                  on_null: str = "error") -> DataFrame:
    """The store calls a changelog batch turns into.

    Columns: ``key, command, field, value, seq, expire_seconds``.  ``set``
    keeps each key's last value, ``hash`` each (key, field)'s last value with
    fields named ``<field>_<column>``, ``sadd``/``zadd`` every distinct member.
    """
    mode = normalize_mode(mode)
    cols = [values] if isinstance(values, str) else list(values or [])
    cols = [c.strip() for part in cols for c in part.split(",") if c.strip()]
    if not cols:
        raise ValueError("at least one value column is required")
    if expire_seconds is not None and int(expire_seconds) <= 0:
        raise ValueError("expiry must be a positive number of seconds")
    check_template(key, changelog.columns)
    missing = [c for c in cols if c not in changelog.columns]
    if missing:
        raise ValueError(f"unknown value columns {missing}")
    if mode == "hash":
        if not field:
            raise ValueError("hash mode needs a field template")
        check_template(field, changelog.columns)
    elif len(cols) != 1:
        raise ValueError(f"{mode} mode takes exactly one value column")

    templates = [key] + ([field] if mode == "hash" else [])
    writes = _guard_nulls(kv_writes(changelog), templates, cols, on_null)
    expire = F.lit(expire_seconds).cast("int")
    if mode == "set":
        rows = writes.select(render(key).alias("key"), F.lit(None).cast("string").alias("field"),
                             F.struct("seq", as_text(F.col(cols[0])).alias("value")).alias("_w"))
        rows = rows.groupBy("key", "field").agg(F.max("_w").alias("_w"))
    elif mode == "hash":
        fields = F.array(*[F.struct(F.concat(render(field), F.lit(f"_{c}")).alias("field"),
                                    F.struct("seq", as_text(F.col(c)).alias("value")).alias("_w"))
                           for c in cols])
        rows = writes.select(render(key).alias("key"), F.inline(fields))
        rows = rows.groupBy("key", "field").agg(F.max("_w").alias("_w"))
    else:
        rows = writes.select(render(key).alias("key"), F.lit(None).cast("string").alias("field"),
                             F.struct("seq", as_text(F.col(cols[0])).alias("value")).alias("_w"))
        rows = rows.groupBy("key", "field", F.col("_w.value").alias("_m")).agg(F.max("_w").alias("_w")).drop("_m")
    command = {"set": "set", "hash": "hset", "sadd": "sadd", "zadd": "sadd"}[mode]
    return rows.select("key", F.lit(command).alias("command"), "field",
                       F.col("_w.value").alias("value"), F.col("_w.seq").alias("seq"),
                       expire.alias("expire_seconds"))


def kv_mirror_operations(changelog: DataFrame, row_key: list[str], key: str, value: str) -> DataFrame:
    """Store calls that make a string-mode mirror of the changelog's current rows:
    ``set`` for every key with a current row, ``del`` for keys whose rows are
    all deleted or retracted, so stale entries leave the store."""
    check_template(key, changelog.columns)
    cols = [c for c in changelog.columns if c not in row_key + ["seq", "row_kind"]]
    last = (changelog.groupBy(*row_key)
            .agg(F.max(F.struct("seq", "row_kind", *[F.col(c) for c in cols])).alias("_l"))
            .select(*row_key, "_l.*"))
    rows = last.select(render(key).alias("key"),
                       F.struct(F.col("row_kind").isin("+I", "+U").alias("_live"), F.col("seq"),
                                as_text(F.col(value)).alias("value")).alias("_w"))
    per_key = rows.groupBy("key").agg(F.max(F.struct(F.col("_w._live"), F.col("_w.seq"),
                                                     F.col("_w.value"))).alias("_b"))
    return per_key.select(
        "key", F.when(F.col("_b._live"), F.lit("set")).otherwise(F.lit("del")).alias("command"),
        F.lit(None).cast("string").alias("field"),
        F.when(F.col("_b._live"), F.col("_b.value")).alias("value"),
        F.col("_b.seq").alias("seq"), F.lit(None).cast("int").alias("expire_seconds"))


def kv_mirror_sink(changelog: DataFrame, row_key: list[str], key: str, value: str,
                   client_factory: Callable[[], KeyValueClient]) -> None:
    """Write a string-mode mirror: current rows set, deleted rows' keys removed."""
    _send(store_calls(kv_mirror_operations(changelog, row_key, key, value)), client_factory)


def write_fields(rows, client_factory: Callable[[], KeyValueClient]) -> None:
    """Set each row's ``field`` of the hash ``key`` to ``value``, or remove it where that is null.

    One call for each row, so a task holds no more than a row of a large hash.
    A store drops a hash with its last field.
    """
    client = None
    try:
        for row in rows:
            client = client or client_factory()
            if row["value"] is None:
                client.hdel(row["key"], row["field"])
            else:
                client.hset(row["key"], {row["field"]: row["value"]})
    finally:
        if client is not None:
            client.close()


def store_calls(operations: DataFrame) -> DataFrame:
    """The calls that deliver ``operations``: ``key, command, entries``.

    ``entries`` lists fields and values.  The hash fields that one write leaves
    go out in one call; a call of another kind has a single entry.
    """
    # A write sets each value column once, so no list is longer than these columns are many.
    return operations.groupBy("key", "command", "seq").agg(F.collect_list(F.struct("field", "value")).alias("entries"))


def _issue(client: KeyValueClient, key: str, command: str, entries: list) -> None:
    if command == "hset":
        client.hset(key, {entry["field"]: entry["value"] for entry in entries})
    elif command == "set":
        client.set(key, entries[0]["value"])
    elif command == "sadd":
        client.sadd(key, entries[0]["value"])
    else:
        client.delete(key)


def _send(calls: DataFrame, client_factory: Callable[[], KeyValueClient], expire_seconds: int | None = None) -> None:
    """Issue calls from every task, or set the expiry of their keys."""
    def send(rows):
        client = None
        try:
            for row in rows:
                client = client or client_factory()
                if expire_seconds is None:
                    _issue(client, row["key"], row["command"], row["entries"])
                else:
                    client.expire(row["key"], int(expire_seconds))
        finally:
            if client is not None:
                client.close()

    calls.foreachPartition(send)


def kv_sink(changelog: DataFrame, mode: str, key: str, client_factory: Callable[[], KeyValueClient],
            field: str | None = None, values: str | list[str] | None = None,
            expire_seconds: int | None = None, on_null: str = "error") -> None:
    """Write a changelog batch into a key-value store.

    Every task issues calls of its own, also where one key takes most writes,
    and none holds more than one call.  With an expiry, each key's is set once
    all its writes are in the store.  Use inside ``foreachBatch`` for a stream:
    a replayed batch issues the same calls, which a store applies idempotently.
    """
    operations = kv_operations(changelog, mode, key, field, values, expire_seconds, on_null)
    _send(store_calls(operations), client_factory)
    if expire_seconds is not None:
        _send(operations.select("key").distinct(), client_factory, expire_seconds)


def write_hashes(rows, client_factory: Callable[[], KeyValueClient]) -> None:
    """Make each row's hash ``key`` hold ``fields``: all values in one call, then fields that are null removed.

    Without ``fields`` the key is deleted.  The same rows written again leave the
    store as it is.
    """
    client = None
    try:
        for row in rows:
            client = client or client_factory()
            if row["fields"] is None:
                client.delete(row["key"])
                continue
            held = {name: value for name, value in row["fields"].items() if value is not None}
            if held:
                client.hset(row["key"], held)
            for name in row["fields"].keys() - held.keys():
                client.hdel(row["key"], name)
    finally:
        if client is not None:
            client.close()
