"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent and normalised: 1 keeps the
natural mix, 0 gives every source the same weight. The exponent is searched so that the
mix meets a target: at least a given entropy, or no source read more than so many times.

The weights become token budgets. A source is read in epochs; each epoch takes its
blocks in another order, and the last epoch stops at the block where the budget ends.
A block is a hash bucket of a source's documents, so a source of any size is planned by a
few hundred rows, and its documents are spread over as many keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellar.jobs.context import materialize

BLOCKS = 256
#: Exponents tried at once; each round narrows the search that many times.
SECTIONS = 16
ROUNDS = 6
#: Rows of a plan that are sent to every task; a longer plan is joined by a shuffle.
BROADCAST_ROWS = 200_000


def _at_exponents(shares: DataFrame, exponents: list[float]) -> dict[float, dict[str, float]]:
    """Entropy and highest repetition of the mixes at some exponents, from one pass over the sources."""
    tried = F.explode(F.array(*map(F.lit, exponents)))
    power = F.pow("share", F.col("x"))
    rows = (
        shares.select("share", tried.alias("x"))
        .groupBy("x")
        .agg(
            F.log(F.sum(power)).alias("log_sum"),
            (F.sum(power * F.log("share")) / F.sum(power)).alias("mean_log"),
            F.max(F.pow("share", F.col("x") - 1)).alias("most"),
            F.min(F.pow("share", F.col("x") - 1)).alias("least"),
        )
        .collect()
    )
    return {
        r.x: {"log_sum": r.log_sum, "entropy": r.log_sum - r.x * r.mean_log, "repeats": r.most / r.least} for r in rows
    }


def find_exponent(shares: DataFrame, min_entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent between 0 and 1 that is nearest to the natural mix or, for repeats, to an even one.

    With ``min_entropy`` (nats): the largest whose mix has that entropy; 0 if none has.
    With ``max_repeats``: the smallest at which no source is read more than that many times
    as often as the least read one.
    """
    if (min_entropy is None) == (max_repeats is None):
        raise ValueError("give either min_entropy or max_repeats")
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        found = _at_exponents(shares, grid)
        if not found:
            return 1.0
        if min_entropy is not None:
            good = [x for x in grid if found[x]["entropy"] >= min_entropy]
            if not good or good[-1] == high:
                return high if good else low
            low, high = good[-1], grid[grid.index(good[-1]) + 1]
        else:
            good = [x for x in grid if found[x]["repeats"] <= max_repeats]
            if not good or good[0] == low:
                return low if good else high
            low, high = grid[grid.index(good[0]) - 1], good[0]
    return low if min_entropy is not None else high


def plan_blocks(blocks: DataFrame, budget_tokens: int | None = None, seed: int = 0, **target: float) -> DataFrame:
    """``source, block, epoch, place``: which blocks are read, and in which order.

    ``blocks`` holds ``source, block, tokens``. Without ``budget_tokens`` the budget is the
    least at which every source is read once in full, so no document is lost.
    """
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("total"))
    corpus = sources.agg(F.sum("total")).first()[0] or 0
    shares = materialize(sources.where("total > 0").withColumn("share", F.col("total") / corpus))
    exponent = find_exponent(shares, **target)
    times = F.pow("share", F.lit(exponent - 1))
    if budget_tokens is None:
        scale = 1 / (shares.agg(F.min(times)).first()[0] or 1)
    else:
        scale = budget_tokens / max(1, corpus) / (shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0] or 1)
    budgets = shares.select("source", (F.col("total") * times * scale).alias("budget"), "total")
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("source", "epoch", "block", F.lit(seed)), "block")
    budget_left = F.col("budget") - F.col("epoch") * F.col("total")
    epochs = F.ceil(F.col("budget") / F.col("total") - 1e-9).cast("int")
    return (
        blocks.join(budgets, "source", "left")
        .withColumn("budget", F.coalesce("budget", F.lit(1.0)))
        .withColumn("total", F.coalesce("total", F.lit(1)))
        .withColumn("epoch", F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1))))
        .withColumn("place", F.row_number().over(order))
        .withColumn("until", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("until") - F.col("tokens") / 2 <= budget_left + 1e-6 * F.col("total"))
        .select("source", "block", "epoch", "place")
    )


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    budget_tokens: int | None = None,
    seed: int = 0,
    **target: float,
) -> DataFrame:
    """The rows of ``docs`` as often as their source's weight asks, with ``mix_epoch`` and ``mix_place``.

    ``target`` is ``min_entropy`` or ``max_repeats``, see ``find_exponent``. Tokens are counted
    as words. Reading a source by ``mix_epoch``, then ``mix_place``, gives its order. Null
    sources are one source. Documents without words go with their block, and a source
    without words is read once. An empty table stays empty. Columns of ``docs`` that are
    named like the two new ones are replaced.
    """
    docs = docs.drop("mix_epoch", "mix_place")
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    block = F.pmod(F.xxhash64(id_col, F.length(text_col)), F.lit(BLOCKS)).cast("int")
    words = F.coalesce(F.regexp_count(text_col, F.lit(r"\S+")), F.lit(0)).cast("long")
    blocks = materialize(
        docs.select(source.alias("source"), block.alias("block"), words.alias("words"))
        .groupBy("source", "block")
        .agg(F.sum("words").alias("tokens"))
    )
    plan = materialize(plan_blocks(blocks, budget_tokens, seed, **target)).select(
        F.col("source").alias("mix_source"), F.col("block").alias("mix_block"), F.col("epoch").alias("mix_epoch"), F.col("place").alias("mix_place")
    )
    if plan.count() <= BROADCAST_ROWS:
        plan = F.broadcast(plan)
    return docs.join(plan, (source == F.col("mix_source")) & (block == F.col("mix_block"))).drop("mix_source", "mix_block")
