"""Mixing sources to target weights by temperature, with a token budget.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are), divided by the sum.  The exponent is
found by bisection: the largest whose weights have at least a wanted entropy,
or the smallest that repeats no source more often than allowed.

The weights become a budget of tokens for each source.  It buys whole epochs of
the source and a part of one more.  That part is the beginning of a permutation:
a hash gives every document a position, blocks of positions are taken in order
while their tokens fit the budget, the block where it ends is parted into
smaller ones in the same way, and only the last few documents are added up one
by one.  No source is ever sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

#: Bits of a position that name a block, at each of the levels of blocks.
BLOCK_BITS, BLOCK_LEVELS = 10, 2
#: Most epochs of one source.
MAX_EPOCHS = 4.0
#: Levels of bisection that one pass over the sources settles, and passes.
LEVELS, PASSES = 5, 5

#: A text's words, as the default measure of its tokens.
WORDS = r"if(btrim(text, ' \t\n\u000b\f\r') = '', 0, size(split(btrim(text, ' \t\n\u000b\f\r'), '[ \\t-\\r]+')))"


def _epochs(power: Column, total: Column, least: Column, budget_share: float | None) -> Column:
    """How often a source comes whose ``share ** (exponent - 1)`` is ``power``."""
    return power / least if budget_share is None else power * F.lit(budget_share) / total


def bisect_exponent(sources: DataFrame, least_entropy: float | None = None, max_epochs: float | None = None,
                    budget_share: float | None = None) -> float:
    """The exponent for ``sources`` with a column ``share`` above 0.

    With ``least_entropy`` (a part of the greatest, from 0 to 1), the largest
    exponent whose weights reach it; with ``max_epochs``, the smallest that
    repeats no source more often.  With both, the repetition limit wins.  Each
    pass tries all exponents that several bisections in a row could reach.
    """
    total, weight = F.sum(F.pow("share", "exponent")), F.pow("share", "exponent")
    entropy = F.log(total) - F.sum(weight * F.col("exponent") * F.log("share")) / total
    power = F.pow("share", F.col("exponent") - 1)
    repeats = _epochs(F.max(power), total, F.min(power), budget_share)

    def search(fits: Column, upwards: bool) -> float:
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            step = (high - low) / 2 ** LEVELS
            tried = F.explode(F.array(*(F.lit(low + i * step) for i in range(2 ** LEVELS + 1))))
            found = {r.exponent: r.fits for r in sources.select("share", tried.alias("exponent")).groupBy("exponent")
                     .agg(fits.alias("fits")).collect()}
            good = [x for x, fit in found.items() if fit]
            if not good:
                return low if upwards else high
            best = max(good) if upwards else min(good)
            low, high = (best, min(1.0, best + step)) if upwards else (max(0.0, best - step), best)
        return low if upwards else high

    if sources.isEmpty() or (least_entropy is None and max_epochs is None):
        return 1.0
    exponent = 0.0
    if least_entropy is not None:
        greatest = sources.agg(F.log(F.count("*"))).first()[0]
        exponent = search(entropy >= least_entropy * greatest - 1e-12, upwards=True)
    if max_epochs is not None:
        exponent = max(exponent, search(repeats <= max_epochs + 1e-12, upwards=False))
    return exponent


def _last_positions(slim: DataFrame, budgets: DataFrame) -> DataFrame:
    """``source, stop``: the first position that a source's ``budget`` no longer pays for."""
    rest = slim.join(budgets.where("budget > 0"), F.expr("name <=> source")).select("name", "position", "tokens", "budget")
    for level in range(1, BLOCK_LEVELS + 1):
        block = F.shiftright("position", 62 - level * BLOCK_BITS)
        sizes = rest.groupBy("name", block.alias("block")).agg(F.sum("tokens").alias("size"), F.first("budget").alias("budget"))
        so_far = F.sum("size").over(Window.partitionBy("name").orderBy("block"))  # at most 1024 blocks
        last = staged(sizes.withColumn("stop", so_far).where("stop > budget and stop - size <= budget")
                      .selectExpr("name as source", "block as last", "budget - (stop - size) as left"), "last-blocks")
        rest = (rest.join(last, F.expr("name <=> source") & (block == F.col("last")))
                .select("name", "position", "tokens", F.col("left").alias("budget")))
    spent = F.sum("tokens").over(Window.partitionBy("name").orderBy("position"))
    return (rest.withColumn("spent", spent).where("spent > budget").groupBy("name").agg(F.min("position").alias("stop"))
            .withColumnRenamed("name", "source"))


def mix(docs: DataFrame, tokens: str = WORDS, least_entropy: float | None = 0.95, max_epochs: float | None = MAX_EPOCHS,
        budget_share: float | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text, source``) drawn to the mixture's weights.

    Returns ``doc`` (a struct of all columns given), ``epoch`` from 0, and
    ``place``, whose order shuffles an epoch.  A row comes once for each epoch
    that takes it.  The budget is ``budget_share`` of all tokens; by default it
    is the least in which every source comes whole at least once, so that no row
    is lost.  ``tokens`` is an SQL expression for the tokens of a row.

    Rows without a source are a source of their own, and a source without any
    tokens comes once.  Rows alike in id and text are drawn alike.
    """
    def position(salt: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("doc_id", "text", salt), 2)

    slim = staged(docs.select(F.col("source").cast("string").alias("name"), position(F.lit(seed)).alias("position"),
                              F.greatest(F.coalesce(F.expr(tokens), F.lit(0)), F.lit(0)).cast("long").alias("tokens")), "tokens")
    held = staged(slim.groupBy("name").agg(F.sum("tokens").alias("held")), "source-tokens")
    total = held.agg(F.sum("held")).first()[0] or 1
    sources = held.where("held > 0").withColumn("share", F.col("held") / total)
    exponent = bisect_exponent(sources, least_entropy, max_epochs, budget_share)
    power = F.pow("share", F.lit(exponent - 1))
    scale = sources.agg(F.sum(F.pow("share", F.lit(exponent))).alias("total"), F.min(power).alias("least")).first()
    epochs = _epochs(power, F.lit(scale.total), F.lit(scale.least), budget_share)
    plan = staged(sources.withColumn("epochs", F.round(epochs, 9)).select(
        F.col("name").alias("source"), F.floor("epochs").cast("int").alias("whole"),
        ((F.col("epochs") - F.floor("epochs")) * F.col("held")).cast("long").alias("budget")), "source-budgets")
    stops = _last_positions(slim, plan.select("source", "budget"))
    drawn = staged(plan.join(stops.withColumnRenamed("source", "stopped"), F.expr("source <=> stopped"), "left")
                   .select("source", "whole", "stop"), "source-epochs")

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                       F.col("source").cast("string").alias("name"), position(F.lit(seed)).alias("position"),
                       F.xxhash64("doc_id", "text").alias("row"))
    times = F.expr("coalesce(whole, 1) + if(position < stop, 1, 0)")
    return (rows.join(drawn, F.expr("name <=> source"), "left").withColumn("times", times).where("times > 0")
            .select("doc", "row", F.explode(F.expr("sequence(0, times - 1)")).alias("epoch"))
            .select("doc", "epoch", F.xxhash64("row", "epoch", F.lit(seed)).alias("place")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table mixed by temperature: which document comes in which epoch, and where in it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc.doc_id", "doc.source", "epoch", "place")
