"""Mixing sources to target weights with a cap on repetition.

Shares follow the weights as long as no source is repeated more often than allowed.
The water level is the amount per unit of weight at which all targets, with capped
sources held at their limit, add up to the words there are. Each source then takes
all its documents as often as fits whole, and once more the first ones in a seeded
order until its target is met; the document on the line is taken in part.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from badgeflow.llm.columns import REST, packed, unpacked
from badgeflow.runtime import checkpoint_root

#: Ranges of the seeded order. Only the range in which a source's target falls is sorted.
RANGES = 1 << 14
#: A table of sources up to this many rows (a name and six numbers each) is broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between white space (space, tab, line feed, vertical tab, form feed, carriage return); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the weights in turn over the sources by code point, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    return sources.select("source", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).alias("weight"))


def capped_targets(sizes: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to rows (source, source_size, weight): water-filling under the cap.

    Sources are ordered by the level at which they reach their cap. The first that isn't
    reached at the level that is left for it and all later ones sets the level for all.
    One row per source, so one ordered window suffices.
    """
    limit = F.col("source_size") * max_epochs
    upto = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    total, weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    held = F.coalesce(F.sum(limit).over(upto), F.lit(0.0))
    used = F.coalesce(F.sum("weight").over(upto), F.lit(0.0))
    level = (total - held) / (weights - used)
    levels = sizes.withColumn("level", F.when(level * F.col("weight") <= limit, level))
    return levels.withColumn("target", F.least(F.coalesce(F.max("level").over(everything) * F.col("weight"), limit), limit)).drop("level")


def mix_plan(keyed: DataFrame, weights: tuple[float, ...], max_epochs: float) -> DataFrame:
    """Per source: size, target, whole repetitions, and where the partial one ends.

    ``keyed`` has source, size and draw (a seeded 64-bit number). Documents with a draw
    below ``cut`` are taken once more; those at ``cut`` to the part ``cut_share``.
    """
    span = (1 << 64) // RANGES
    place = F.floor((F.col("draw") / 2 + (1 << 62)) / (span // 2)).cast("int")
    ranged = keyed.withColumn("range", place)
    sums = ranged.groupBy("source", "range").agg(F.sum("size").alias("size")).checkpoint()
    sizes = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = capped_targets(sizes.join(cycling_weights(sizes, weights).withColumnRenamed("source", "s"), F.expr("source <=> s")).drop("s"), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.least(F.floor(epochs + 1e-9), F.lit(int(max_epochs)))
    targets = targets.withColumn("whole", whole).withColumn("rest", F.greatest(F.round(F.col("target") - F.col("whole") * F.col("source_size")), F.lit(0.0)))
    # A rest that rounds to all of a source is one more repetition.
    full = (F.col("source_size") > 0) & (F.col("rest") >= F.col("source_size"))
    targets = targets.withColumns({"whole": F.col("whole") + full.cast("int"), "rest": F.when(full, 0.0).otherwise(F.col("rest"))})

    running = Window.partitionBy("source").orderBy("range")
    before = F.sum("size").over(running) - F.col("size")
    line = sums.withColumn("before", before).join(targets.withColumnRenamed("source", "s"), F.expr("source <=> s")).drop("s")
    line = line.where("before <= rest and rest < before + size").select("source", "range", "before", "rest").checkpoint()

    on_line = ranged.join(_small(line).withColumnsRenamed({"source": "s", "range": "r"}), F.expr("source <=> s and range = r"))
    draws = on_line.groupBy("source", "draw", "before", "rest").agg(F.sum("size").alias("size"))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("draw")) - F.col("size")
    cuts = draws.withColumn("upto", upto).where("upto <= rest and rest < upto + size").select("source", F.col("draw").alias("cut"), ((F.col("rest") - F.col("upto")) / F.col("size")).alias("cut_share"))
    return targets.drop("rest").join(cuts.withColumnRenamed("source", "s"), F.expr("source <=> s"), "left").drop("s")


def _small(sources: DataFrame) -> DataFrame:
    """A checkpointed table with a row per source, marked for broadcast if it has few rows."""
    return F.broadcast(sources) if sources.count() <= BROADCAST_SOURCES else sources


def mix(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """Adds how much of each document the mix takes: size, source_size, target, taken. Columns of these names are replaced.

    Sizes are words. Sources by code point, null last, have the weights in turn. All
    targets together equal all words. ``taken`` is a whole number of repetitions but
    for the one document of a source on which its target ends. Documents without words
    are taken 0 times; a null source is a source; rows repeated with equal key and text
    are treated alike. The choice depends on key, text and seed only.
    """
    checkpoint_root(docs.sparkSession)
    own = F.struct(word_count(F.col("text")).alias("size"), F.xxhash64(F.lit(seed), F.col(key), F.xxhash64("text")).alias("draw"))
    needed = ["source", key, "text"]
    sized = packed(docs, *needed).withColumn("own", own)
    plan = mix_plan(sized.select("source", "own.size", "own.draw"), weights, max_epochs).checkpoint()
    plan = plan.select(F.struct(*plan.columns).alias("plan"))
    size, draw = F.col("own.size"), F.col("own.draw")
    part = F.when(draw < F.coalesce("plan.cut", F.lit(-(1 << 63))), size).when(draw == F.col("plan.cut"), F.round(size * F.col("plan.cut_share"))).otherwise(0)
    added = {"size": size, "source_size": F.col("plan.source_size"), "target": F.col("plan.target"), "taken": (size * F.col("plan.whole") + part).cast("long")}
    kept = [(F.col(c) if c in needed else F.col(f"{REST}.`{c}`")).alias(c) for c in docs.columns if c not in added]
    return sized.join(_small(plan), F.expr("source <=> plan.source")).select(*kept, *(v.alias(k) for k, v in added.items()))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, the one on the line cut to its part.

    Has the columns of ``docs``.
    """
    needed = ["source", options.get("key", "doc_id"), "text"]
    taken = mix(packed(docs, *needed), **options)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    each = taken.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    cut = F.array_join(F.slice(F.split(F.trim("text"), r"[\x20\x09-\x0D]+"), 1, F.greatest(left, F.lit(1)).cast("int")), " ")
    return unpacked(each.withColumn("text", F.when(left >= F.col("size"), F.col("text")).otherwise(cut)), docs.columns, *needed)
