"""Mixing the sources of a corpus to target weights.

Each source's documents are laid end to end in a pseudorandom order and cut into
blocks of a fixed number of words. The mix is a row of slots, one block each,
grouped into output shards. Every shard draws how many of its slots each source
gets, from a multinomial distribution with the target weights. A source's slots,
numbered over all shards, go through a pseudorandom permutation of that source,
which gives the place of the slot's block in the source's order; places beyond
the last block start another pass over the source. Slots a source drew beyond
its target are handed to sources that drew too few, so totals are exact.

Everything is DataFrame functions; the text itself is read once, to count words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealbook.sources.store import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

_CELLS = 4096
_DOCS_PER_BUCKET = 1 << 16
_PERMUTE_ROUNDS = 24


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    marks = F.regexp_replace(F.btrim(text, F.lit(WHITE_SPACE)), WORD + r"[\x20\x09-\x0D]*", "x")
    return F.coalesce(F.length(marks), F.lit(0)).cast("bigint")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Image of `index` under a pseudorandom permutation of 0 to size - 1, one
    per `key`. Each round mirrors the index about a random centre if a hash that
    both mirror images share says so."""
    def mirror(x: Column, i: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(*key, i), size) - x, size)
        return F.when(F.xxhash64(*key, i, F.greatest(x, other)) > 0, other).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_PERMUTE_ROUNDS)), index.cast("bigint"), mirror)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source of `sizes` (source, size): source_no in code point
    order with null last, documents, source_size and target, in words.

    The sources share `share` times all words by weight, the weights repeating
    in source order. A target stops at `most` times the source's size and leaves
    the rest to the others: sources fill up in the order of size over weight, and
    `level`, the words per unit of weight, is greatest once all that stop have."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    everywhere = Window.partitionBy()
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(0, Window.unboundedFollowing)
    cap = F.lit(float(most)) * F.col("source_size")
    left = F.lit(float(share)) * F.sum("source_size").over(everywhere) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
            .withColumn("source_no", F.row_number().over(order))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               (F.col("source_no") - 1) % len(weights) + 1))
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least(cap, F.max("level").over(everywhere) * F.col("weight")))
            .drop("level", "weight"))


def _slots(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """The mix as one row per slot: shard, slot, and which block of which source
    fills it with how many words."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    cells = sources.where("slots > 0").select("source_no", "first_slot", "slots", F.explode(F.sequence(
        F.expr(f"first_slot * {_CELLS} div {total or 1}"),
        F.expr(f"(first_slot + slots - 1) * {_CELLS} div {total or 1}"))).alias("cell"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("slot")), F.lit(total or 1))
    drawn = (spark.range(total).withColumnRenamed("id", "slot").withColumn("draw", draw)
             .withColumns({"cell": F.expr(f"draw * {_CELLS} div {total or 1}"),
                           "shard": F.expr(f"slot div {shard_blocks}")})
             .join(cells, "cell").where("draw >= first_slot and draw < first_slot + slots")
             .select("shard", "slot", "source_no"))
    by_shard = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = materialize(drawn.groupBy("shard", "source_no").agg(F.count(F.lit(1)).alias("drawn")).select(
        "shard", "source_no", F.coalesce(F.sum("drawn").over(by_shard), F.lit(0)).alias("earlier"), "drawn",
        F.sum("drawn").over(Window.partitionBy("source_no")).alias("total")))

    # Places past a source's last are spare; places no slot drew are open.
    in_order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    settled = (sources.join(counts.groupBy("source_no").agg(F.sum("drawn").alias("total")), "source_no", "left")
               .select("source_no", "slots", F.coalesce("total", F.lit(0)).alias("total"))
               .withColumns({k: F.coalesce(F.sum(F.greatest(v, F.lit(0))).over(in_order), F.lit(0)) for k, v in (
                   ("spare_before", F.col("total") - F.col("slots")), ("open_before", F.col("slots") - F.col("total")))}))
    settled = materialize(settled)
    gaps = settled.where("slots > total").select(
        F.col("source_no").alias("other_no"), F.explode(F.sequence("total", F.col("slots") - 1)).alias("other_place"),
        (F.col("open_before") + F.col("other_place") - F.col("total")).alias("spare"))
    within = Window.partitionBy("shard", "source_no").orderBy("slot")
    rank = F.col("earlier") + F.row_number().over(within) - 1
    placed = (drawn.join(counts, ["shard", "source_no"]).withColumn("rank", rank)
              .withColumn("place", permuted(F.col("rank"), F.col("total"), F.lit(seed), F.col("source_no")))
              .join(settled.select("source_no", "slots", "spare_before"), "source_no")
              .withColumn("spare", F.when(F.col("place") >= F.col("slots"),
                                          F.col("spare_before") + F.col("place") - F.col("slots"))
                          .otherwise(-1 - F.col("slot")))
              .join(gaps, "spare", "left")
              .select("shard", "slot", F.coalesce("other_no", "source_no").alias("source_no"),
                      F.coalesce("other_place", "place").alias("place")))
    return (placed.join(sources.select("source_no", "blocks", "source_size", "words"), "source_no")
            .withColumns({"block": F.expr("place % blocks"), "pass": F.expr("place div blocks")})
            .withColumn("begin", F.col("block") * block_words)
            .select("shard", "slot", "source_no", "block", F.least(
                F.lit(block_words), F.col("source_size") - F.col("begin"),
                F.col("words") - F.col("pass") * F.col("source_size") - F.col("begin")).alias("filled")))


def mix(docs: DataFrame, weights: Sequence[float] = (1.0,), share: float = 1.0, most: float = 2.0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        block_words: int = 512, shard_blocks: int = 8192, seed: int = 7) -> DataFrame:
    """Where the words of each document go in a mix of all sources.

    The mix holds `share` times the words of `docs`, dealt to the sources by
    `weights`, none more than `most` times its size (see `source_targets`).

    Returns one row per input row: doc_id, text_key (a hash of the text), source,
    size in words, source_size, target (the source's words in the mix), taken
    (the document's, repeats counted) and uses, an array of shard, slot, place
    (where in the slot), word (the first taken, from 0) and words. A source's
    taken words are its target, rounded; no document gives more than `most`
    times its size, rounded up to whole passes. A null or empty text gives no
    words; null is a source like any other. Reruns give the same mix."""
    text, doc_id = F.col(f"`{text_col}`"), F.col(f"`{id_col}`")
    sizes = materialize(docs.select(doc_id.alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                    F.col(f"`{source_col}`").alias("source"), word_count(text).alias("size")))
    in_order = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = materialize(
        source_targets(sizes, weights, share, most)
        .withColumns({"words": F.round("target").cast("bigint"), "blocks": blocks})
        .withColumn("slots", F.when(F.col("source_size") > 0, F.expr("words div source_size") * F.col("blocks")
                                    + F.ceil(F.expr("words % source_size") / block_words)).otherwise(0))
        .withColumn("first_slot", F.coalesce(F.sum("slots").over(in_order), F.lit(0))))
    slots = _slots(sources, block_words, shard_blocks, seed)

    named = sources.select(F.col("source").alias("_source"), "source_no", "source_size", "target", "documents")
    known = sizes.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    order = F.xxhash64(F.lit(seed), "doc_id", "text_key")
    filled = (known.where("size > 0").withColumn("order", order)
              .withColumn("bucket", F.pmod("order", F.expr(f"documents div {_DOCS_PER_BUCKET} + 1"))))
    # A source's documents are added up within buckets, then bucket by bucket.
    by_bucket = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = filled.groupBy("source_no", "bucket").agg(F.sum("size").alias("_size")).select(
        "source_no", "bucket", F.coalesce(F.sum("_size").over(by_bucket), F.lit(0)).alias("bucket_start"))
    within = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id", "text_key").rowsBetween(
        Window.unboundedPreceding, 0)
    row = ["doc_id", "text_key", "source", "size", "source_size", "target"]
    laid = (filled.withColumn("end", F.sum("size").over(within)).join(starts, ["source_no", "bucket"])
            .select(*row, "source_no", (F.col("bucket_start") + F.col("end") - F.col("size")).alias("start")))
    parts = laid.withColumn("block", F.explode(F.sequence(
        F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}"))))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.coalesce("filled", F.lit(0)))
    use = F.when(end > begin, F.struct(
        "shard", "slot", (begin - F.col("block") * block_words).alias("place"),
        (begin - F.col("start")).alias("word"), (end - begin).alias("words")))
    used = (parts.join(slots, ["source_no", "block"], "left")
            .groupBy("source_no", "start", *row)
            .agg(F.coalesce(F.sum(F.when(end > begin, end - begin)), F.lit(0)).alias("taken"),
                 F.array_sort(F.collect_list(use)).alias("uses"))
            .select(*row, "taken", "uses"))
    idle = known.where("size = 0").select(*row, F.lit(0).cast("bigint").alias("taken"),
                                          F.array().cast(used.schema["uses"].dataType).alias("uses"))
    return used.unionByName(idle)


def mixed_blocks(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mix itself, from the result of `mix` over the same documents: one row
    per slot with shard, slot and text, its words joined by one space."""
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("text")).withColumn(
        "_key", F.xxhash64("text")).dropDuplicates(["_id", "_key"])
    taken = mixed.where("taken > 0").select("doc_id", "text_key", "uses").join(
        texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    pieces = (taken.withColumn("all", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
              .select("all", F.inline("uses"))
              .select("shard", "slot", F.struct("place", F.array_join(
                  F.slice("all", F.col("word").cast("int") + 1, F.col("words").cast("int")), " ").alias("text")).alias("part")))
    return pieces.groupBy("shard", "slot").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("part")), lambda p: p["text"]), " ").alias("text"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix half as large again as the corpus takes of each document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix(docs, weights=(3, 1, 2), share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", "taken")
