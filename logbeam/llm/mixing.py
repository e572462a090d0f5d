"""Mixing document sources to target weights.

The volume of the mix is shared among sources by weight.  A source gives each
of its words at most a fixed number of times; what it can't give goes to the
others by weight.  The targets become whole blocks of words: Sainte-Laguë's
highest quotients give each source its number of blocks, and then each shard of
a source its part of them.  A shard's documents stand in a seeded order, and its
quota is taken from a seeded block onwards, in turn and around the end, so that
few documents are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logbeam.sources.workspace import stored_table

WORD = r"[^\x20\x09-\x0D]+"
#: Words of a block; a source's share is exact to about half a block.
BLOCK_WORDS = 64
#: Words of a shard, about 100 MB of text, and its rows: documents are only ordered within a shard.
SHARD_WORDS, SHARD_ROWS = 16_000_000, 250_000


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], volume: float, repeats: int) -> DataFrame:
    """Add each source's ``target`` in words; ``sources`` has a row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn.  A target
    is ``level`` times the weight, or ``repeats`` times the source if that is
    less.  With the sources in the order in which a rising level fills them, the
    level is the highest that the first few, taken as full, leave to the rest.
    """
    cap = F.col("source_size") * F.lit(float(repeats))
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    weighted = sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                               (F.row_number().over(ordered) - 1) % len(weights) + 1)
    )
    full_first = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    before = full_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(volume) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    return (
        weighted.withColumn("_level", left / weight_left)
        .withColumn("target", F.least(cap, F.max("_level").over(everything) * F.col("weight")))
        .drop("_level")
    )


def highest_quotients(parties: DataFrame, by: list[str], votes: str, seats: Column, name: str) -> DataFrame:
    """Sainte-Laguë: per group of ``by``, give ``seats`` to the highest votes / (2k + 1).

    Seats are votes by a common divisor, rounded.  Rounding moves their sum by half a
    seat per party at most, and so the divisor by as much in proportion.  A party's
    seats therefore lie that near its proportional share: fewer are certain, and only
    the quotients in between are ranked, about five per party on average.
    """
    group = Window.partitionBy(*by)
    part = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(group)), F.lit(0.0))
    share, near = seats * part, part * F.count(F.lit(1)).over(group) / 2 + 0.5
    sure = F.greatest(F.floor(share - near) - 1, F.lit(0)).cast("long")
    counted = parties.withColumns({"_seats": seats, "_share": share, "_most": F.ceil(share + near) + 1, "_sure": sure})
    counted = counted.withColumns({"_id": F.struct(*parties.columns), "_given": F.sum("_sure").over(group)})
    asked = counted.filter(F.col("_share") > 0).select(
        *by, "_id", "_seats", "_sure", "_given",
        F.explode(F.sequence("_sure", "_most")).alias("_k"), votes,
    )
    best = Window.partitionBy(*by).orderBy(F.desc(F.col(votes) / (2 * F.col("_k") + 1)), "_id", "_k")
    won = (
        asked.withColumn("_rank", F.row_number().over(best))
        .groupBy("_id").agg((F.first("_sure") + F.count_if(F.col("_rank") <= F.col("_seats") - F.col("_given")))
                            .alias(name))
    )
    return counted.join(won, "_id", "left").select(*parties.columns, F.coalesce(name, F.lit(0)).alias(name))


def mix_plan(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), volume: float = 1.5, repeats: int = 2,
             seed: int = 17, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS,
             shard_rows: int = SHARD_ROWS, row: str | None = None) -> DataFrame:
    """What the mix takes of every document row.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` (words, repeats counted), and where in the document the words that
    are taken once more than the others lie: ``extra_from`` to ``extra_to``,
    around the end if the first is larger; ``rounds`` is how often all are taken.
    A null text has no words and gives none.  The same rows and seed give the
    same mix, however the rows are partitioned.  ``row`` names a column that is
    unique for each row; the plan then has it too.
    """
    keys = [row] if row else []
    spark = documents.sparkSession
    sized = documents.select(*keys, "doc_id", "source", word_count("text").alias("size"),
                             F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("_text"))
    sized = stored_table(spark, "document-sizes", sized)
    same_source = lambda a, b: a["source"].eqNullSafe(b["source"])
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    sources = source_targets(sources, weights, volume, repeats)
    sources = highest_quotients(
        sources.withColumn("_all", F.lit(0)), ["_all"], "target",
        F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words).cast("long"), "blocks",
    ).drop("_all").withColumn(
        "shards", F.greatest(F.ceil((F.col("source_size") + 1) / shard_words), F.ceil(F.col("_rows") / shard_rows)))
    sources = stored_table(spark, "source-quotas", sources)

    placed = sized.join(sources, same_source(sized, sources), "left").select(
        *keys, "doc_id", sized["source"], "size", "source_size", "target",
        F.pmod(F.xxhash64("doc_id", F.lit(seed), "_text"), F.greatest("shards", F.lit(1))).alias("shard"), "_text",
    )
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    shards = shards.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    shards = highest_quotients(
        shards.select("source", "shard", "shard_size", "blocks"), ["source"], "shard_size", F.col("blocks"), "quota"
    ).select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "quota")
    shards = stored_table(spark, "shard-quotas", shards)

    order = Window.partitionBy("source", "shard").orderBy(
        F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", "_text", *keys)
    words = F.least(F.col("quota") * block_words, F.col("shard_size") * repeats)
    first_block = F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.ceil((F.col("shard_size") + 1) / block_words))
    inside = lambda at: F.least(F.greatest(at - F.col("_start"), F.lit(0)), F.col("size"))
    laid = (
        placed.join(shards, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")), "left")
        .withColumn("_start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size"))
        .withColumn("rounds", F.coalesce(F.floor(F.try_divide(words, F.col("shard_size"))), F.lit(0)))
        .withColumn("_from", first_block * block_words)
        .withColumn("_to", F.col("_from") + words - F.col("rounds") * F.col("shard_size"))
        .withColumn("_around", F.col("_to") > F.col("shard_size"))
        .withColumn("extra_from", inside(F.col("_from")))
        .withColumn("extra_to", inside(F.when(F.col("_around"), F.col("_to") - F.col("shard_size")).otherwise(F.col("_to"))))
    )
    extra = F.col("extra_to") - F.col("extra_from") + F.when(F.col("_around"), F.col("size")).otherwise(0)
    return laid.select(*keys, "doc_id", "source", "size", "source_size", "target",
                       (F.col("rounds") * F.col("size") + extra).cast("long").alias("taken"),
                       "rounds", "extra_from", "extra_to", F.col("_around").alias("around_end"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of ``documents``: a row each time a document is taken.

    A document that the mix takes in part gives a row with those words and the
    white space before each; ``n_chars``, if there, is brought up to date.
    Rows may share a ``doc_id`` or have none: each is taken by its own plan.
    """
    numbered = stored_table(documents.sparkSession, "numbered-documents",
                            documents.withColumn("_row", F.monotonically_increasing_id()))
    plan = mix_plan(numbered, row="_row", **options).filter("taken > 0").select(
        "_row", F.struct("size", "rounds", "extra_from", "extra_to", "around_end").alias("_plan"))
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    part = lambda first, last: F.array_join(F.slice(words, first + 1, F.greatest(last - first, F.lit(0))), "")
    span = lambda first, last: (
        F.when(last <= first, F.lit(None)).when((first == 0) & (last == F.col("_plan.size")), F.col("text"))
        .otherwise(part(first, last)))
    start, end = F.col("_plan.extra_from").cast("int"), F.col("_plan.extra_to").cast("int")
    extras = F.when(F.col("_plan.around_end"), F.array(span(F.lit(0), end), span(start, F.col("_plan.size").cast("int")))
                    ).otherwise(F.array(span(start, end)))
    texts = F.concat(F.array_repeat("text", F.col("_plan.rounds").cast("int")), extras)
    taken = numbered.join(plan, "_row")
    taken = taken.withColumn("_taken", F.explode(texts)).filter("_taken is not null").withColumn("text", F.col("_taken"))
    if "n_chars" in documents.columns:
        taken = taken.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return taken.select(*documents.columns)
