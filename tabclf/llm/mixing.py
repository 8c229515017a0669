"""Mixing sources to target weights by fitting word budgets.

Each source gets a budget of words. Whole passes over a source come first. The rest of its budget
is a subset-sum problem over document lengths: documents are counted by exact length, most of each
length's share is taken in proportion, and bounded-knapsack dynamic programming closes the small
budget that remains. Which documents of a length are taken follows a seeded hash, so reruns agree.

Only counts by (source, length) enter the fitting, one task per source; a source's documents are
never gathered.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclf.llm.selection import unused_name
from tabclf.operators.running import running_totals

#: Words that dynamic programming may still place: a bit set of this size per step.
KNAPSACK = 1 << 14


def fit_lengths(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    ``lengths`` are positive and distinct. The result is within ``KNAPSACK`` words' reach exact:
    no other choice of the documents left by the first two steps comes nearer.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    taken = [c * budget // total for c in counts]
    rest = budget - sum(n * t for n, t in zip(lengths, taken))
    order = sorted(range(len(lengths)), key=lambda k: -lengths[k])
    for k in order:
        more = min(counts[k] - taken[k], max(0, rest - KNAPSACK) // lengths[k])
        taken[k] += more
        rest -= more * lengths[k]
    keep, reached, steps = (1 << (rest + 1)) - 1, 1, []
    for k in order:
        left, part = counts[k] - taken[k], 1
        while left > 0 and part * lengths[k] <= rest and not reached >> rest & 1:
            part = min(part, left)
            after = (reached | reached << part * lengths[k]) & keep
            if after != reached:
                steps.append((k, part, reached))
                reached = after
            left, part = left - part, 2 * part
    place = reached.bit_length() - 1
    for k, part, before in reversed(steps):
        if not before >> place & 1:
            taken[k] += part
            place -= part * lengths[k]
    return taken


def source_targets(sizes: DataFrame, most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)``: all words shared out by weight.

    ``sizes`` has one row per source: ``source``, ``source_size``, ``weight``. A target stops at
    ``most`` times its source's size; what it gives up goes to the others by weight, until no
    target is above. That leaves one level of words per unit of weight for the sources below their
    stop, found by a few one-row aggregates.
    """
    full = F.col("source_size") * F.lit(float(most))
    total = float(sizes.agg(F.sum("source_size")).first()[0] or 0)
    level = 0.0
    while True:
        stopped = full <= F.col("weight") * F.lit(level)
        row = sizes.agg(
            F.coalesce(F.sum(F.when(stopped, full)), F.lit(0.0)), F.sum(F.when(~stopped, F.col("weight").cast("double")))
        ).first()
        if not row[1] or (total - row[0]) / row[1] <= level:
            break
        level = (total - row[0]) / row[1]
    return sizes.select("source", "source_size", F.least(full, F.col("weight") * F.lit(level)).alias("target"))


def cycled_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, repeating over the sources by code point, null last."""
    keyed = sizes.select(
        "*", F.lit(0).alias("all"), F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"), F.lit(1).alias("one")
    )
    ranked = running_totals(keyed, ["all"], ["missing", "name"], ["one"])
    return ranked.select("source", "source_size", (F.col("one_before") % cycle + 1).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, most: int = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document, one row per input row.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies`` and
    ``taken`` (``copies * size``). ``weights`` is ``(source, weight)``; without it,
    :func:`cycled_weights` apply. No document is taken more than ``most`` times. Documents without
    words are taken 0 times more than the whole passes. A null source is a source of its own;
    repeated rows count each; columns other than the id, text and source are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", "source", words.alias("size")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    if weights is None:
        weighed = cycled_weights(sizes)
    else:
        named = weights.select(F.col("source").alias("named"), "weight")
        weighed = sizes.join(named, F.col("source").eqNullSafe(F.col("named")), "left").select(
            "source", "source_size", F.coalesce("weight", F.lit(0)).alias("weight")
        )
    targets = source_targets(weighed.checkpoint(), most)
    goals = targets.select(
        F.col("source").alias("goal"), "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int").alias("passes"),
    )
    lengths = sized.where("size > 0").groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("size")
        budget = round(group["target"].iloc[0] - group["passes"].iloc[0] * group["source_size"].iloc[0])
        chosen = fit_lengths(group["size"].tolist(), group["n"].tolist(), max(0, budget))
        return pd.DataFrame({"of": group["source"], "length": group["size"], "chosen": chosen})

    chosen = (
        lengths.join(goals, F.col("source").eqNullSafe(F.col("goal")))
        .groupBy("source")
        .applyInPandas(fit, "of string, length bigint, chosen bigint")
    )
    ranked = running_totals(
        sized.select(
            "*", F.col("source").isNull().alias("missing"), F.coalesce("source", F.lit("")).alias("name"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"), F.lit(1).alias("one"),
        ),
        ["missing", "name", "size"],
        ["draw", "doc_id"],
        ["one"],
    )
    again = F.coalesce(F.col("one_before") < F.col("chosen"), F.lit(False)).cast("int")
    return (
        ranked.join(chosen, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")), "left")
        .join(goals, F.col("source").eqNullSafe(F.col("goal")))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("passes") + again).alias("copies"))
        .withColumn("taken", F.col("copies") * F.col("size"))
    )


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None, most: int = 3, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Rows that share an id go by the largest count."""
    name = unused_name(docs)
    copies = mix_sources(docs, weights, most, seed).groupBy(F.col("doc_id").alias(name)).agg(F.max("copies").alias(name + "n"))
    taken = docs.join(copies.where(F.col(name + "n") > 0), F.col("doc_id").eqNullSafe(F.col(name)))
    return taken.withColumn(name, F.explode(F.sequence(F.lit(1), F.col(name + "n")))).select(*docs.columns)
