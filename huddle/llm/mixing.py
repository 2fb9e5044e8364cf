"""Mixing sources to target weights by temperature.

A source's natural share of all tokens is raised to a power between 0 (all
sources alike) and 1 (as they are). The power is bisected until the shares reach
a target entropy, then raised again if a small source would be repeated too
often. Each source then gets its part of the token budget as whole passes over
its documents and one pass that stops when the budget is spent. Every pass runs
through the source's blocks of documents in an order of its own.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from huddle.llm.columns import share_of
from huddle.session import ensure_checkpoint_dir

BLOCKS = 1024
SEED = 101


def temperature_weights(tokens: np.ndarray, entropy: float = 0.95, repeats: float = 4.0, budget: float | None = None) -> np.ndarray:
    """Weights of sources with so many tokens: they sum to 1 and have at least ``entropy`` times the highest
    possible entropy, unless a source would then be used more than ``repeats`` times to fill ``budget``
    tokens (default: as many as there are)."""
    total = float(tokens.sum())
    used = tokens > 0
    if not used.any():
        return np.zeros(len(tokens))
    budget = total if budget is None else budget
    logs = np.log(tokens[used] / total)

    def weights(power: float) -> np.ndarray:
        w = np.exp(power * logs - (power * logs).max())
        return w / w.sum()

    def bisect(fits_below: bool, fits: Callable[[np.ndarray], bool]) -> float:
        low, high = 0.0, 1.0
        for _ in range(50):
            mid = (low + high) / 2
            low, high = (mid, high) if fits(weights(mid)) == fits_below else (low, mid)
        return low if fits_below else high

    def enough(w: np.ndarray) -> bool:
        return -(w * np.log(w)).sum() >= entropy * np.log(len(w))

    def seldom(w: np.ndarray) -> bool:
        return (w * budget / tokens[used]).max() <= max(repeats, budget / total)

    power = 1.0 if enough(weights(1.0)) else bisect(True, enough)
    if not seldom(weights(power)):
        power = max(power, bisect(False, seldom))
    found = np.zeros(len(tokens))
    found[used] = weights(power)
    return found


def _shares(doc_id: Column, turn: Column | int) -> Column:
    """Where a document stands in a pass: a number in [0, 1) whose leading part is its block."""
    return share_of(F.struct(doc_id.alias("d"), F.lit(turn).cast("int").alias("t")), SEED)


def plan_mix(docs: DataFrame, entropy: float = 0.95, repeats: float = 4.0, budget: float | None = None) -> DataFrame:
    """One row a source: ``source, tokens, weight, epochs, whole, cut``.

    The source is used for ``whole`` passes and for those documents of one more
    whose place in it is below ``cut``. Tokens are words parted by white space. A null
    source is a source of its own.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sized = docs.select("source", "doc_id", F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens")).checkpoint()
    sources = sorted(sized.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect(), key=lambda r: (r.source is None, r.source))
    tokens = np.array([r.tokens for r in sources], float)
    weights = temperature_weights(tokens, entropy, repeats, budget)
    epochs = weights * (tokens.sum() if budget is None else budget) / np.maximum(tokens, 1)
    epochs = np.where(np.abs(epochs - epochs.round()) < 1e-9, epochs.round(), epochs)
    rows = [(r.source, int(t), float(w), float(e), int(e)) for r, t, w, e in zip(sources, tokens, weights, epochs, strict=True)]
    plan = spark.createDataFrame(rows, f"source {docs.schema['source'].dataType.simpleString()}, tokens long, weight double, epochs double, whole int")
    # The last pass: whole blocks while the budget lasts, then documents of one block.
    last = sized.alias("d").join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).select(
        "p.source", "d.tokens", _shares(F.col("d.doc_id"), F.col("p.whole")).alias("place"),
        ((F.col("p.epochs") - F.col("p.whole")) * F.col("p.tokens")).alias("left"),
    ).withColumn("block", F.floor(F.col("place") * BLOCKS))
    blocks = last.groupBy("source", "block", "left").agg(F.sum("tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    split = blocks.withColumn("before", before).where("before < left AND before + n >= left").select("source", "block", "before")
    inside = last.alias("l").join(split.alias("s"), F.col("l.source").eqNullSafe(F.col("s.source")) & (F.col("l.block") == F.col("s.block")))
    inside = inside.select("l.source", "l.place", "l.tokens", "l.left", "s.before")
    so_far = F.col("before") + F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    cuts = inside.withColumn("so_far", so_far).where("so_far <= left").groupBy("source").agg(F.max("place").alias("cut"))
    starts = split.select("source", (F.col("block") / BLOCKS).alias("start"))
    plan = plan.alias("p").join(cuts.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left")
    plan = plan.join(starts.alias("s"), F.col("p.source").eqNullSafe(F.col("s.source")), "left")
    # A place at the cut still belongs to the mix, so the cut lies just above it.
    return plan.select("p.*", F.coalesce(F.col("c.cut") + F.lit(2.0**-53), F.col("s.start"), F.lit(0.0)).alias("cut")).checkpoint()


def mix_sources(docs: DataFrame, plan: DataFrame, copy: str = "copy", position: str = "position") -> DataFrame:
    """The rows of ``docs`` as often as ``plan`` uses them, with the number of the pass and a position in the mix.

    Sorted by ``position`` (0 to 1), the sources follow each other in their
    target weights throughout. ``copy`` and ``position`` name the new columns
    and must not be columns of ``docs``.
    """
    d, p = docs.alias("mixed_docs"), plan.alias("mix_plan")
    doc_id, whole = F.col("mixed_docs.doc_id"), F.col("mix_plan.whole")
    uses = whole + (_shares(doc_id, whole) < F.col("mix_plan.cut")).cast("int")
    turns = F.when(uses > 0, F.sequence(F.lit(0), uses - 1)).otherwise(F.array().cast("array<int>"))
    place = F.transform(turns, lambda t: F.struct(t.alias("turn"), ((t + F.when(t < whole, _shares(doc_id, t)).otherwise(
        _shares(doc_id, whole) / F.col("mix_plan.cut") * (F.col("mix_plan.epochs") - whole))) / F.col("mix_plan.epochs")).alias("at")))
    # The plan was made from a list on the driver, one row a source, so it can be sent to every task.
    joined = d.join(F.broadcast(p), F.col("mixed_docs.source").eqNullSafe(F.col("mix_plan.source")))
    rows = joined.select("mixed_docs.*", F.explode(place).alias(f"{copy}_{position}"))
    return rows.withColumns({copy: F.col(f"{copy}_{position}.turn"), position: F.col(f"{copy}_{position}.at")}).drop(f"{copy}_{position}")
