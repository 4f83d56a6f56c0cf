"""A Merkle manifest of a dataset, and proofs that climb it in a recursive query.

Each row is a leaf: the digest of its fields.  Leaves stand in order within
their group, every ``ARITY`` consecutive nodes have one parent, and the groups'
roots are the leaves of a tree above them.  A digest is the lowercase
hexadecimal SHA-256 of the concatenated inputs, child digests as text.

*Build.*  Rows are numbered through a range shuffle, never in one task, and one
aggregate a level turns runs of siblings into their parents.  Every node is
kept as a row with its parent's name and its siblings' digests.

*Climb.*  ``WITH RECURSIVE`` carries the leaves of one run up together, since
they share all siblings above their own run: a step joins the parent link, folds
each leaf's digest with the siblings there and appends these to the proof.
Every leaf passes the few nodes near the root, so that part of the tree, at most
``UPPER_NODES`` nodes a level, is broadcast; below it, nodes are joined by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

ARITY = 8
#: Levels with at most this many nodes (about half a KB each) are broadcast.
UPPER_NODES = 512
_TOP = 1000  # levels of the tree over the groups are counted from here

_CLIMB = """
WITH RECURSIVE climb(node, level, subroot, proof, ids, run, folded) AS (
  SELECT node, level, subroot, proof, ids, run, folded FROM {starts}
  UNION ALL
  SELECT HINT n.parent, n.parent_level, c.subroot, concat(c.proof, unhex(n.before), unhex(n.after)), c.ids, c.run,
         transform(c.folded, x -> unhex(sha2(concat(n.before, lower(hex(x)), n.after), 256)))
  FROM climb c JOIN {links} n ON c.node = n.node)
SELECT * FROM climb WHERE level >= {top}
"""


def digest_of(*fields: Column) -> Column:
    """Digest of a row: each field as its UTF-8 byte count, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _numbered(rows: DataFrame, by: list[str]) -> DataFrame:
    """Add ``position``, each row's place in the order of ``by``, counted from 0."""
    dealt = staged(rows.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)).alias("place")), "ordered")
    # One row for each shuffle partition, so this window stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return dealt.join(F.broadcast(parts), "part").select(*rows.columns, (F.col("before") + F.col("place")).alias("position"))


def _name(level: int, at: str) -> Column:
    return F.concat_ws("/", "tree", F.lit(level), F.expr(at))


def _runs(nodes: DataFrame, *columns: str) -> DataFrame:
    """Runs of siblings (``tree, run, left, nodes``), each with the columns named and in order."""
    return (nodes.groupBy("tree", F.expr(f"at div {ARITY}").alias("run"))
            .agg(F.max("left").alias("left"), F.array_sort(F.collect_list(F.struct("at", *columns))).alias("nodes")))


def _parents(runs: DataFrame, level: int) -> DataFrame:
    """The nodes above runs, on ``level``; ``left`` is how many their tree has there."""
    return runs.select("tree", F.col("run").alias("at"), F.expr(f"(left + {ARITY - 1}) div {ARITY}").alias("left"),
                       _name(level, "run").alias("node"), F.lit(level).alias("level"),
                       F.sha2(F.array_join("nodes.digest", ""), 256).alias("digest"))


def _siblings(i: Column, digests: Column) -> tuple[Column, Column]:
    """Digests before and after place ``i`` of a run, joined."""
    return F.array_join(F.slice(digests, F.lit(1), i), ""), F.array_join(F.slice(digests, i + 2, F.lit(ARITY)), "")


def _grow(nodes: DataFrame, level: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build trees up from nodes on one level: their roots, and each level's nodes linked to their parents."""
    roots, links = [], []
    while not nodes.isEmpty():
        roots.append(nodes.where("left = 1"))
        runs = staged(_runs(nodes.where("left > 1"), "node", "level", "digest"), "node-runs")
        level += 1
        before, after = _siblings(F.col("i"), F.col("digests"))
        links.append(runs.select("tree", "run", F.col("nodes.digest").alias("digests"), F.posexplode("nodes").alias("i", "own"))
                     .select("own.node", "own.level", _name(level, "run").alias("parent"), F.lit(level).alias("parent_level"),
                             before.alias("before"), after.alias("after")))
        nodes = _parents(runs, level)
    return roots, links


def _climb(starts: DataFrame, links: DataFrame, top: int, hint: str = "") -> DataFrame:
    """Take runs of leaves up along ``links`` until they reach level ``top``."""
    spark, limit = starts.sparkSession, "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # the limit guards against endless recursion; a tree ends at its root
    try:
        return staged(spark.sql(_CLIMB.replace("HINT", hint), starts=starts, links=links, top=top), "climbed")
    finally:
        spark.conf.set(limit, before)


def audit(rows: DataFrame, fields: list[str], group: str, order: str, received: dict[str, str] | None = None) -> DataFrame:
    """Digests of every row in the manifest, and whether the row as received still leads to the root.

    A leaf is the digest of ``fields``.  Leaves ascend by ``order`` within their
    ``group``, groups by name, null first.  ``received`` names, for fields that
    may have changed since, the columns that hold them now.

    Returns ``id`` (the ``order`` column), ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (digest of all siblings from the leaf's run to the root),
    ``folded_root`` (from the received row and these siblings) and
    ``verified``.  Nulls in any column count as values.  Rows that share an
    order value stand by their digests, and repeated rows are leaves of their
    own.  An empty table has no rows and no root.
    """
    leaf = digest_of(*(F.col(f"`{f}`") for f in fields))
    now = received or {}
    same = reduce(Column.__and__, (F.col(f"`{f}`").eqNullSafe(F.col(f"`{c}`")) for f, c in now.items()), F.lit(True))
    copy = digest_of(*(F.col(f"`{now.get(f, f)}`") for f in fields))
    leaves = staged(rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("id"), leaf.alias("digest"),
                                F.when(~same, copy).alias("copy")), "leaves")
    placed = _numbered(leaves, ["group", "id", "digest", "copy"])
    groups = _numbered(placed.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("left")), ["group"])
    groups = staged(groups.select(F.col("group").alias("of"), "first", "left", F.col("position").alias("tree")), "groups")
    placed = placed.join(groups, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("position") - F.col("first")).alias("at"), "left", "id", "digest", "copy")

    runs = staged(_runs(placed, "id", "digest", "copy"), "leaf-runs")
    lone = runs.where("left = 1").select("tree", F.col("run").alias("at"), "left", _name(0, "run").alias("node"),
                                         F.lit(0).alias("level"), F.col("nodes")[0]["digest"].alias("digest"))
    subroots, links = _grow(_parents(runs.where("left > 1"), 1), 1)
    subroots = staged(reduce(DataFrame.unionByName, subroots, lone), "subroots")
    n_groups = subroots.count()
    above = subroots.select(F.lit(-1).alias("tree"), F.col("tree").alias("at"), F.lit(n_groups).alias("left"), "node", "level", "digest")
    roots, more = _grow(above, _TOP)
    root = reduce(DataFrame.unionByName, roots, above.limit(0)).first()
    top, root = (root.level, root.digest) if root else (0, None)

    def folded(x: Column, i: Column) -> Column:
        before, after = _siblings(i, F.col("nodes.digest"))
        up = F.coalesce(x["copy"], x["digest"])
        return F.unhex(F.when(F.col("left") == 1, up).otherwise(F.sha2(F.concat(before, up, after), 256)))

    climbed = runs.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        F.when(F.col("left") == 1, _name(0, "run")).otherwise(_name(1, "run")).alias("node"),
        F.when(F.col("left") == 1, 0).otherwise(1).alias("level"), F.unhex("subroot").alias("subroot"),
        F.lit(b"").alias("proof"), F.col("nodes.id").alias("ids"), F.unhex(F.array_join("nodes.digest", "")).alias("run"),
        F.transform("nodes", folded).alias("folded"))
    links = links + more
    if links:
        links = reduce(DataFrame.unionByName, links)
        wide = links.groupBy("level").count().where(F.col("count") > UPPER_NODES).agg(F.max("level")).first()[0]
        if wide is not None:
            climbed = _climb(climbed, links.where(F.col("level") <= wide), wide + 1, "/*+ MERGE(n) */")
            links = links.where(F.col("level") > wide)
        climbed = _climb(climbed, links, top, "/*+ BROADCAST(n) */")
    def text(digest: Column) -> Column:
        return F.lower(F.hex(digest))

    digests = F.transform(F.sequence(F.lit(0), F.size("ids") - 1), lambda i: text(F.substring("run", 32 * i + 1, F.lit(32))))
    before, after = _siblings(F.col("i"), F.col("digests"))
    return (climbed.select("subroot", "proof", "ids", "folded", digests.alias("digests"), F.posexplode("ids").alias("i", "id"))
            .select("id", F.get("digests", F.col("i")).alias("leaf"), text(F.col("subroot")).alias("subroot"), F.lit(root).alias("root"),
                    F.sha2(F.concat(before, after, text(F.col("proof"))), 256).alias("proof_sha256"),
                    text(F.get("folded", F.col("i"))).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
