"""Mix sources to target weights with Sainte-Laguë apportionment.

The mix is counted in blocks of equal length. Blocks go to sources, and within
a source to its shards, by highest quotients, which gives every shard a whole
number of blocks. A shard then takes its blocks from its documents in a seeded
random order, beginning anew when it has more blocks than one pass holds.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.llm.storage import stored
from isobar.llm.words import first_words

BLOCK = 64
SHARD = 1_000_000


def apportion(parties: DataFrame, group: list[str], party: list[str], votes: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the group's ``seats`` dealt to its parties by highest quotients votes/(2k-1).

    A party's seats differ from its exact share by at most half its part of the
    group's party count, plus a half. Seats below that range are sure, so only
    the quotients within it are ranked: about four for each party.
    """
    whole = Window.partitionBy(*group)
    part = F.when(F.sum(votes).over(whole) > 0, F.col(votes) / F.sum(votes).over(whole)).otherwise(F.lit(0.0))
    spread = F.col("part") * F.count(F.lit(1)).over(whole) / 2 + 0.5
    ranged = (
        parties.withColumn("part", part)
        .withColumn("sure", F.greatest(F.lit(0), F.floor(F.col("part") * F.col(seats) - spread)).cast("long"))
        .withColumn("most", F.greatest("sure", F.ceil(F.col("part") * F.col(seats) + spread)).cast("long"))
        .withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    )
    ranked = ranged.withColumn("seat", F.explode(F.sequence("sure", "most")))
    quotient = F.when(F.col("seat") > F.col("sure"), F.col(votes) / (2 * F.col("seat") - 1))
    order = Window.partitionBy(*group).orderBy(quotient.desc_nulls_last(), *party)
    won = (F.col("seat") > F.col("sure")) & (F.col("votes_rank") <= F.col("open")) & (F.col(votes) > 0)
    return (
        ranked.withColumn("votes_rank", F.row_number().over(order))
        .groupBy(*parties.columns)
        .agg((F.first("sure") + F.sum(won.cast("long"))).alias("quota"))
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``source, source_size`` with ``target``: the share of all sizes by weight, no source above ``most`` times its size.

    Sources take the weights in turn, by code point, null last. What a capped
    source can't take is shared by weight among the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    # The water level if all sources before this one are full; the right one is the highest.
    level = (F.sum("source_size").over(everything) * share - before) / rest
    return (
        capped.withColumn("level", level)
        .withColumn("target", F.least("cap", F.col("weight") * F.greatest(F.max("level").over(everything), F.lit(0.0))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...],
    share: float = 1.0,
    most: float = 2.0,
    seed: int = 7,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``taken``, the part of each document's size that the mix takes.

    ``taken`` counts repeats: twice the size means two passes, and a shard's
    last document may be taken in part, from its beginning. ``size`` is a whole
    number, null counting as 0. A null source is a source of its own. Equal
    rows share their places in an order that doesn't matter. The documents are
    read three times, so store them first if their size is dear to compute.
    """
    rows = documents.drop("source_size", "target", "taken").select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id), F.col(size)).alias("place"),
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    parties = targets.select("*", F.lit(1).alias("mix"), F.round(F.sum("target").over(Window.partitionBy()) / BLOCK).cast("long").alias("seats"))
    shards = F.ceil(F.greatest("source_size", F.lit(1)) / SHARD)
    sources = stored(apportion(parties, ["mix"], ["source"], "target", "seats").withColumn("shards", shards), "sources")
    placed = with_small(rows, sources.select("source", "source_size", "target", "shards"), ["source"]).withColumn(
        "shard", F.pmod("place", "shards")
    )
    filled = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    dealt = with_small(filled, sources.select("source", F.col("quota").alias("blocks")), ["source"])
    words = F.least(F.col("quota") * BLOCK, (F.col("shard_size") * most).cast("long"))
    quotas = stored(
        apportion(dealt, ["source"], ["shard"], "shard_size", "blocks").select("source", "shard", "shard_size", words.alias("words")), "quotas"
    )

    order = Window.partitionBy("source", "shard").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("size").over(order), F.lit(0))
    length = F.greatest("shard_size", F.lit(1))
    last_pass = F.greatest(F.lit(0), F.least(F.col("size"), F.col("words") % length - before))
    taken = F.floor(F.col("words") / length) * F.col("size") + last_pass
    return with_small(placed, quotas, ["source", "shard"]).select("row.*", "source_size", "target", taken.cast("long").alias("taken"))


def with_small(frame: DataFrame, table: DataFrame, keys: list[str], rows: int = 100_000) -> DataFrame:
    """Inner join on ``keys``, null matching null; ``table`` is broadcast only if it has at most ``rows`` rows."""
    named = table.withColumnsRenamed({k: f"{k}_key" for k in keys})
    side = F.broadcast(named) if named.limit(rows + 1).count() <= rows else named
    match = reduce(and_, [F.col(k).eqNullSafe(F.col(f"{k}_key")) for k in keys])
    return frame.join(side, match).drop(*[f"{k}_key" for k in keys])


def mixed_text(mixed: DataFrame, text: str = "text", size: str = "size") -> DataFrame:
    """The mix itself: every row once for each whole pass taken, and once more, cut after its last word taken, for the rest."""
    whole = F.floor(F.col("taken") / F.greatest(F.col(size), F.lit(1))).cast("int")
    rest = F.col("taken") - whole * F.col(size)
    copies = F.array_repeat(F.lit(None).cast("long"), whole)
    parts = F.concat(copies, F.when(rest > 0, F.array(rest)).otherwise(F.array().cast("array<long>")))
    cut = F.when(F.col("taken_part").isNull(), F.col(text)).otherwise(first_words(F.col(text), F.col("taken_part")))
    return mixed.withColumn("taken_part", F.explode(parts)).withColumn(text, cut).drop("taken_part")
