"""Mix sources to target weights, in blocks of equal numbers of words.

Each source gets a target from its weight, at most ``repeats`` times its size. The
whole mix is cut into blocks of ``BLOCK`` words, which Sainte-Lague's method hands
to the sources: each next block goes to the highest quotient of target and odd
divisor. A source shares its blocks among its shards the same way. A shard's
documents, in an order drawn from the seed, form one line of words; the shard
gives its quota of blocks from the start of that line, and goes round again
where the quota is longer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import free_name
from tidemark.llm.quality import split_words
from tidemark.runtime import pin

#: Words in a block.
BLOCK = 100
#: Documents in a shard, on average.
SHARD = 5_000


def apportion(units: DataFrame, group: list[str], unit: str) -> DataFrame:
    """Hand out each group's ``seats`` to its units in proportion to ``votes``; adds the count as ``won``.

    Sainte-Lague's method: seats go to the highest of the quotients ``votes / 1,
    votes / 3, votes / 5, ...``. Rounded shares come within one seat per unit of
    that, so only the quotients next to them are ranked. Ties go to the lower unit.
    Groups of null keys are groups of their own. Without votes no seat is won.
    """
    whole = Window.partitionBy(*group)
    votes, all_votes, seats = F.col("votes"), F.col("_all"), F.col("seats")
    rows = units.withColumns({"_all": F.sum("votes").over(whole), "_units": F.count("*").over(whole)})
    rows = rows.withColumn("_first", F.when(all_votes > 0, F.floor(votes * seats / all_votes + 0.5)).otherwise(0).cast("long"))
    rows = rows.withColumn("_left", F.when(all_votes > 0, seats - F.sum("_first").over(whole)).otherwise(0))
    more = F.col("_left") > 0
    reach = F.ceil(votes / all_votes * (F.abs("_left") + F.col("_units"))) + 1
    reach = F.when((F.col("_left") != 0) & (votes > 0), F.when(more, reach).otherwise(F.least(reach, F.col("_first")))).otherwise(0)
    # Seats above the rounded share if some are left, or the last seats below it if too many are given.
    seat = F.transform(F.sequence(F.lit(0), reach), lambda k: F.when(k > 0, F.col("_first") + F.when(more, k).otherwise(1 - k)))
    rows = rows.withColumn("_seat", F.explode(seat)).withColumn("_quotient", votes / (2 * F.col("_seat") - 1))
    best_first = F.when(more, F.col("_quotient")).otherwise(-F.col("_quotient"))
    order = Window.partitionBy(*group).orderBy(F.col("_seat").isNull(), best_first.desc(), F.when(more, F.col(unit)).asc(), F.col(unit).desc())
    changed = F.col("_seat").isNotNull() & (F.row_number().over(order) <= F.abs("_left"))
    rows = rows.withColumn("_step", F.when(changed, F.signum("_left")).otherwise(0).cast("long"))
    return rows.groupBy(*units.columns).agg((F.first("_first") + F.sum("_step")).alias("won"))


def source_targets(sources: DataFrame, weights: tuple[int, ...], percent: int, repeats: int) -> DataFrame:
    """Add to each row of ``source, source_size`` its ``target`` in words.

    Sources take ``weights`` in turn by code point, null last. Together they get
    ``percent`` of all words. No target is over ``repeats`` times the source's size;
    what is cut off is shared by the others by weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    rows = rows.withColumns({"most": repeats * F.col("source_size"), "total": F.sum("source_size").over(Window.partitionBy()) * percent / 100})
    # In the order of most / weight the sources reach their limit one after another as the share per weight grows.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    weight_left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = rows.withColumn("level", (F.col("total") - F.coalesce(before, F.lit(0))) / weight_left).withColumn("place", F.row_number().over(filling))
    free = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct("place", "level"))
    level = F.min(free).over(Window.partitionBy())["level"]
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    weights: tuple[int, ...] = (5, 2, 1), percent: int = 150, repeats: int = 2, seed: int = 1,
) -> DataFrame:
    """Add to every row what the mix takes of it, as the struct ``mix``.

    Fields: ``size``, words of the text (null and blank texts have none);
    ``source_size`` and ``target``, words of its source and its target; ``taken``,
    words the mix takes, repeats counted, at most ``repeats`` times ``size``. Rows
    without a source are a source of their own. The result depends only on the
    rows and the seed, except among rows that repeat an ID, which may swap places.
    An own column named ``mix`` is replaced.
    """
    docs = docs.drop("mix")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.struct(
        F.size(split_words(F.col(text_column))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"), F.col(source_column).cast("string").alias("source"),
    ).alias("_mix"))
    sizes = pin(rows.select("_mix.*"))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    targets = source_targets(per_source.select("source", "source_size"), weights, percent, repeats)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK).cast("long")
    quotas = targets.withColumns({"votes": F.col("target"), "seats": seats, "all": F.lit(0)})
    quotas = apportion(quotas, ["all"], "source").select("source", "source_size", "target", F.col("won").alias("seats"))
    shards = per_source.select(F.col("source").alias("of"), F.ceil(F.col("rows") / SHARD).alias("shards"))
    quotas = pin(quotas.join(shards, F.col("source").eqNullSafe(F.col("of"))).drop("of"))

    def placed(rows: DataFrame, source: str, draw: str) -> DataFrame:
        of = quotas.withColumnsRenamed({c: f"_{c}" for c in quotas.columns})
        joined = rows.join(of, F.col(source).eqNullSafe(F.col("_source")))
        return joined.withColumn("_shard", F.expr(f"pmod({draw}, _shards)"))

    shard_sizes = placed(sizes, "source", "draw").groupBy("_source", "_shard", F.col("_seats").alias("seats")).agg(F.sum("size").alias("votes"))
    won = apportion(shard_sizes, ["_source"], "_shard").select(
        F.col("_source").alias("_in"), F.col("_shard").alias("_at"), (F.col("won") * BLOCK).alias("_quota"), F.col("votes").alias("_line")
    )
    rows = placed(rows, "_mix.source", "_mix.draw").join(pin(won), F.col("_source").eqNullSafe(F.col("_in")) & (F.col("_shard") == F.col("_at")))
    line = Window.partitionBy("_source", "_shard").orderBy("_mix.draw", F.col("row")[id_column], "_mix.size")
    size = F.col("_mix.size")
    before = F.sum(size).over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - size
    rounds = F.when(F.col("_line") > 0, F.floor(F.col("_quota") / F.col("_line"))).otherwise(0)
    rest = F.greatest(F.col("_quota") - rounds * F.col("_line") - before, F.lit(0))
    taken = F.least(rounds * size + F.least(rest, size), repeats * size).cast("long")
    mix = F.struct(size.alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("taken"))
    return rows.select("row.*", mix.alias("mix"))


def mixed_documents(docs: DataFrame, **settings: object) -> DataFrame:
    """The documents of the mix: each row as often as it is taken, to the nearest whole text."""
    own = free_name(docs, "_mix")
    rows = mix_sources(docs.withColumnRenamed("mix", own), **settings)
    copies = F.round(F.col("mix.taken") / F.greatest(F.col("mix.size"), F.lit(1))).cast("int")
    rows = rows.withColumn("mix", F.explode(F.array_repeat(F.lit(0), copies)))
    return rows.select(*[F.col(own).alias(c) if c == "mix" else F.col(c) for c in docs.columns])
