"""Mix sources to target weights by apportioning equal blocks of words.

Blocks go to the sources with the highest quotients (Sainte-Laguë), then to
each source's shards in the same way. A shard's documents lie in a seeded order
on a ring; its quota of blocks is taken from a seeded starting point onward.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffcast.llm.streams import stored
from staffcast.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def apportion(parties: DataFrame, group: list[str], votes: str, seats: str, order: list[str]) -> DataFrame:
    """Give each group's ``seats`` to its parties by the highest quotients votes / (2 s + 1).

    With n parties and V votes for S seats, every party surely gets the seats
    it would have at a divisor of V / (S - n/2), and none it wouldn't have at
    V / (S + n/2). Only the quotients between the two, at most about 2 n of
    them, are ranked. Ties go by ``order``. Adds ``quota``; parties without
    votes get 0.
    """
    every = Window.partitionBy(*group)
    known = parties.withColumns({"_v": F.sum(votes).over(every), "_n": F.sum((F.col(votes) > 0).cast("int")).over(every)})
    share = F.col(votes) / F.col("_v")
    sure = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - F.col("_n") / 2) + F.lit(0.5 - 1e-9)))
    most = F.floor(share * (F.col(seats) + F.col("_n") / 2) + F.lit(0.5 + 1e-9))
    bounds = known.withColumns({
        "_sure": F.when(F.col(votes) > 0, sure).otherwise(0).cast("long"),
        "_most": F.when(F.col(votes) > 0, most).otherwise(0).cast("long"),
    }).withColumn("_left", F.col(seats) - F.sum("_sure").over(every))
    offers = bounds.where("_most > _sure").withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
    rank = F.row_number().over(every.orderBy((F.col(votes) / (2 * F.col("_seat") - 1)).desc(), *order, "_seat"))
    keys = [*dict.fromkeys([*group, *order])]
    won = offers.withColumn("_rank", rank).where("_rank <= _left").groupBy(*keys).agg(F.count("*").alias("_won"))
    same = [F.col(f"p.{k}").eqNullSafe(F.col(f"w.{k}")) for k in keys]
    joined = bounds.alias("p").join(won.alias("w"), same, "left")
    return joined.select(
        *[F.col(f"p.{c}") for c in parties.columns], (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("quota")
    )


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Targets of sources (``source``, ``source_size``): weighted shares of ``share`` times all words.

    A target stops at ``most`` times its source's size; what exceeds it goes to
    the others by weight. With the sources ordered by limit over weight, the
    stopped ones come first, so running sums find them in one pass.
    """
    name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(name) - 1, F.lit(len(weights))) + 1).cast("int"))
    ordered = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", most * F.col("source_size"))
    tight = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tight.rowsBetween(Window.unboundedPreceding, -1)
    after = tight.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    leveled = ordered.withColumn("level", level).withColumn("stopped", F.col("level") * F.col("weight") >= F.col("limit"))
    rest = F.min(F.when(~F.col("stopped"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(Window.partitionBy())
    return leveled.withColumn("rest", rest["level"]).select(
        "source", "source_size",
        F.when(F.col("stopped"), F.col("limit")).otherwise(F.col("rest") * F.col("weight")).alias("target"),
    )


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: int = 2,
                seed: int = 17, block_words: int = 16, shard_words: int = 500_000, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Choose how many words of each document a mix takes, so that sources reach their targets.

    Sources in code-point order, null last, take ``weights`` in turn. A source
    is cut into shards of about ``shard_words`` words by document id, so a large
    one spreads over many tasks; quotas are whole blocks of ``block_words``.
    No document is taken more than ``most`` (at most 2) times. The same rows
    and seed give the same mix.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target``,
    ``taken`` and ``ranges``, the runs of words taken (``start`` to before
    ``stop``), one for each time. A null text has size 0. Repeated rows count
    as often as they occur; other columns are ignored.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "sizes")
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    sources = sources.withColumn("shards", F.ceil(F.greatest(F.lit(1), F.col("source_size") / shard_words)))
    seats = sources.withColumns({"_all": F.lit(0), "blocks": F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")})
    sources = stored(apportion(seats, ["_all"], "target", "blocks", ["source"]).drop("_all", "blocks"), "sources")

    by_source = F.col("d.source").eqNullSafe(F.col("s.source"))
    placed = sized.alias("d").join(F.broadcast(sources.alias("s")) if sources.count() <= 10_000 else sources.alias("s"), by_source).select(
        "d.*", "source_size", "target", F.col("quota").alias("source_quota"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")).alias("shard"),
    )
    shards = placed.groupBy("source", "shard").agg(
        F.sum("size").alias("length"), F.first("source_quota").alias("source_quota"))
    quotas = apportion(shards, ["source"], "length", "source_quota", ["source", "shard"])
    same = F.col("d.source").eqNullSafe(F.col("q.source")) & (F.col("d.shard") == F.col("q.shard"))
    ring = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    laid = placed.withColumn("end", F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))
    laid = laid.alias("d").join(quotas.alias("q"), same).select("d.*", "length", "q.quota")
    first = F.pmod(F.xxhash64("shard", F.lit(seed + 2)), F.greatest("length", F.lit(1)))
    amount = F.least(F.col("quota") * block_words, most * F.col("length"))
    begin = F.col("end") - F.col("size")

    def covered(turn: Column) -> Column:  # what the arc covers of the document on this turn of the ring
        at = first - begin - turn * F.col("length")
        return F.struct(F.greatest(F.lit(0), at).alias("start"), F.least(F.col("size"), at + amount).alias("stop"))

    turns = F.transform(F.sequence(F.lit(0), F.lit(2)), covered)
    ranges = F.filter(turns, lambda r: r["stop"] > r["start"])
    return laid.select("doc_id", "size", "source_size", "target", ranges.alias("ranges")).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("ranges", F.lit(0).cast("long"), lambda n, r: n + r["stop"] - r["start"]).alias("taken"), "ranges",
    )


def mixed_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents of a mix: one row for each time that a document is taken.

    A document taken in part keeps just those words, with the white space after
    each but the last, and its ``n_chars`` is counted anew. Rows that repeat a
    ``doc_id`` are each taken alike.
    """
    chosen = mix.groupBy("doc_id").agg(F.min("ranges").alias("_ranges"), F.min("size").alias("_size"))
    rows = docs.join(chosen, "doc_id").withColumn("_range", F.explode("_ranges"))
    whole = (F.col("_range.start") == 0) & (F.col("_range.stop") == F.col("_size"))
    words = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # each word with the space after it
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    part = F.slice(words, F.col("_range.start").cast("int") + lead + 1, (F.col("_range.stop") - F.col("_range.start")).cast("int"))
    text = F.when(whole, F.col("text")).otherwise(F.rtrim(F.array_join(part, ""), F.lit(" \t\n\x0b\x0c\r")))
    out = rows.withColumn("text", text)
    return out.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of all sources takes."""
    return mix_sources(read_table(spark, folder, "documents"))
