"""Mixing sources to target weights, in whole blocks of words.

Each source is one stream of words, cut into blocks of fixed length. Output shards draw how many of their
slots go to each source (multinomially); a source's slots are numbered through all shards, and a
pseudorandom permutation of its block numbers, another one for each pass over the source, says which
block fills which slot. Slots and blocks then meet in a join on the block number.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from facetlake.session import stash

WORDS = r"([^\x20\x09-\x0D]+)"
#: A word with the blanks after it, the first one also with those before it; together they are the whole text.
SPACED = r"((?:\A[\x20\x09-\x0D]+)?[^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"
#: Words in a block, blocks in an output shard, and words, about, in one stretch of a source's stream.
BLOCK, SHARD, STRETCH = 128, 1024, 1 << 21


def share_out(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight, none above ``most`` times its size; what they can't take goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), {i for i, n in enumerate(sizes) if n and weights[i] > 0}
    left = min(total, most * sum(sizes[i] for i in open_))
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level >= most * sizes[i]}
        for i in full or open_:
            targets[i] = most * sizes[i] if full else weights[i] * level
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def _permutation(blocks: int, source: int, turn: int) -> tuple[int, int]:
    """Factor and offset of a permutation i -> (factor * i + offset) mod blocks."""
    factor = int(blocks * (0.6180339887, 0.7548776662)[turn % 2]) + source + 1
    while gcd(factor, blocks) != 1:
        factor += 1
    return factor % blocks if blocks > 1 else 1, (source * 7919 + turn * 104729) % blocks


def _sources(spark: SparkSession, totals: DataFrame, weights: list[float], share: float, most: float, block: int) -> DataFrame | None:
    """One row for each source: its number, size, target, blocks, slots and permutations.

    Runs on the driver over one row for each source; sources are few, as each has a weight.
    """
    rows = sorted(totals.collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["words"] for r in rows]
    given = [weights[i % len(weights)] for i in range(len(rows))]
    table = []
    for i, (row, target) in enumerate(zip(rows, share_out(sizes, given, share * sum(sizes), most), strict=True)):
        blocks = -(-sizes[i] // block)
        slots = round(target * blocks / sizes[i]) if sizes[i] else 0
        turns = [_permutation(blocks, i, turn) if blocks else (1, 0) for turn in range(-(-int(most * 100) // 100) + 1)]
        table.append((i, row["source"], sizes[i], float(target), blocks, slots, turns))
    schema = "number int, source string, source_size long, target double, blocks long, slots long, turns array<struct<factor long, offset long>>"
    return spark.createDataFrame(table, schema)


def _slots(spark: SparkSession, sources: DataFrame, shard: int, seed: int) -> DataFrame:
    """(number, shard, ordinal) of every slot: draws by shard, then as many more or fewer as bring a source to its slots."""
    rows = sources.select("number", "slots").where("slots > 0").orderBy("number").collect()
    total = sum(r["slots"] for r in rows)
    bounds, up = [], 0
    for r in rows:
        up += r["slots"]
        bounds.append(up / total)
    shards = max(1, -(-total // shard))
    # A draw falls to the first source whose bound lies above it.
    draw = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    place = F.size(F.filter(F.array(*map(F.lit, bounds or [1.0])), lambda b: b <= draw))
    number = F.array(*[F.lit(r["number"]) for r in rows] or [F.lit(0)])
    drawn = spark.range(total).select(F.floor(F.col("id") / shard).alias("shard"), F.get(number, F.least(place, F.lit(max(0, len(rows) - 1)))).alias("number"))
    counts = drawn.groupBy("number", "shard").count()
    so_far = F.sum("count").over(Window.partitionBy("number").orderBy("shard"))
    counts = counts.withColumn("end", so_far).join(F.broadcast(sources.select("number", "slots")), "number")
    kept = counts.select("number", "shard", (F.col("end") - F.col("count")).alias("start"), F.least("end", "slots").alias("end"))
    used = counts.groupBy("number").agg(F.max("end").alias("used"))
    short = F.broadcast(sources.where("slots > 0").select("number", "slots")).join(used, "number", "left")
    ordinals = F.explode(F.sequence("start", F.col("end") - 1)).alias("ordinal")
    extra = short.select("number", F.coalesce("used", F.lit(0)).alias("start"), F.col("slots").alias("end")).where("start < end")
    extra = extra.select("number", ordinals).select("number", F.pmod(F.xxhash64("number", "ordinal"), F.lit(shards)).alias("shard"), "ordinal")
    return kept.where("start < end").select("number", "shard", ordinals).unionByName(extra)


def _pieces(block: int) -> Column:
    """A document's stretch of its source's stream as one entry for each block that it reaches into."""
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block)

    def piece(words: Column, at: Column) -> Column:
        begin = F.greatest(at * block, F.col("start"))
        n = F.least((at + 1) * block, F.col("start") + F.col("size")) - begin
        text = F.array_join(F.slice(words, (begin - F.col("start") + 1).cast("int"), n.cast("int")), "")
        return F.struct(at.alias("block"), begin.alias("begin"), n.alias("words"), text.alias("text"))

    split = F.array(F.regexp_extract_all("text", F.lit(SPACED), 1))
    return F.explode(F.flatten(F.transform(split, lambda words: F.transform(F.sequence(first, last), lambda at: piece(words, at)))))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    share: float = 1.5,
    most: float = 2.0,
    block: int = BLOCK,
    shard: int = SHARD,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """A mix of ``share`` times the words of ``docs`` (doc_id, source, text) by the sources' weights.

    ``weights`` go to the sources in order of their names, null last, and repeat. No source is taken more
    than ``most`` times over (a whole number), and no document either. Returns two tables: the mix, one row for each piece of a
    document in a slot (shard, number, ordinal, begin, doc_id, source, words, text), and the documents with their size, source_size
    and target. Null texts have no words. The same input gives the same mix.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col("doc_id").cast("long"), "source", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "size", F.regexp_count("text", F.lit(WORDS)).cast("long")
    )
    # Rows are told apart by id and content, so that ids may repeat or be null; equal rows share one text.
    sized = sized.withColumn("row", F.struct(F.col("doc_id").isNull().alias("none"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("source", "text").alias("content")))
    spot = F.xxhash64("row")
    narrow = stash(sized.select("row", "doc_id", "source", "size"), "document-sizes")
    sources = _sources(spark, narrow.groupBy("source").agg(F.sum("size").alias("words")), list(weights), share, most, block)
    sources = stash(sources, "mixed-sources")
    named = narrow.join(F.broadcast(sources.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    # Running totals by stretches of a source, so that a large source is many pieces of work.
    stretch = F.pmod(spot, F.ceil(F.col("source_size") / STRETCH) + 1)
    parted = named.select("row", "size", "number", stretch.alias("stretch"))
    sums = parted.groupBy("number", "stretch").agg(F.sum("size").alias("words"))
    sums = sums.withColumn("before", F.sum("words").over(Window.partitionBy("number").orderBy("stretch")) - F.col("words")).drop("words")
    inside = F.sum("size").over(Window.partitionBy("number", "stretch").orderBy("row").rowsBetween(Window.unboundedPreceding, 0))
    started = (
        parted.withColumn("inside", inside - F.col("size"))
        .join(sums, ["number", "stretch"])
        .select("row", "number", "size", (F.col("before") + F.col("inside")).alias("start"))
        .where("size > 0")
    )
    return _fill(sized, started, sources, spark, block, shard, seed), named.select("doc_id", "source", "size", "source_size", "target")


def _fill(sized: DataFrame, started: DataFrame, sources: DataFrame, spark: SparkSession, block: int, shard: int, seed: int) -> DataFrame:
    texts = sized.where("size > 0").dropDuplicates(["row"]).select("row", "doc_id", "source", "text")
    pieces = started.join(texts, "row").select("doc_id", "source", "number", _pieces(block).alias("piece"))
    pieces = pieces.select("doc_id", "source", "number", "piece.*")
    turn = F.get("turns", F.floor(F.col("ordinal") / F.col("blocks")).cast("int"))
    wide = "decimal(19,0)"  # the product of two block numbers may exceed a long
    index = F.pmod(turn["factor"].cast(wide) * F.pmod("ordinal", "blocks").cast(wide) + turn["offset"], F.col("blocks").cast(wide)).cast("long")
    slots = _slots(spark, sources, shard, seed).join(F.broadcast(sources.select("number", "blocks", "turns")), "number")
    slots = slots.select("shard", "number", "ordinal", index.alias("block"))
    return slots.join(pieces, ["number", "block"]).select("shard", "number", "ordinal", "begin", "doc_id", "source", "words", "text")
