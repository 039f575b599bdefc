"""Near-duplicate names within a small edit distance, without comparing all
pairs.

Two strings within edit distance k become equal after deleting at most k
characters from each (a substitution is one deletion on both sides, an
insertion one deletion on the other). So every pair within distance k shares
at least one of its strings' "deletion variants" (the string with up to k
characters removed). Joining names on their variants therefore finds every
such pair exactly; the join only meets names that share a variant, and each
candidate pair is then checked with Spark's built-in Levenshtein distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealbook.sources.store import ensure_checkpoint_dir


def _variant_hashes(s: Column, k: int) -> Column:
    """Distinct 64-bit hashes of the strings obtained from `s` by deleting up to
    k (1 or 2) characters, `s` itself included."""
    n = F.char_length(s)
    places = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    one = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, n))))
    hashes = F.concat(F.array(F.xxhash64(s)), F.when(n >= 1, one).otherwise(F.array()))
    if k >= 2:
        two = F.flatten(F.transform(
            places,
            lambda i: F.when(i < n, F.transform(
                F.sequence(i + 1, F.greatest(n, i + 1)),
                lambda j: F.xxhash64(F.concat(F.substring(s, 1, i - 1),
                                              F.substring(s, i + 1, j - i - 1),
                                              F.substring(s, j + 1, n))))).otherwise(F.array())))
        hashes = F.concat(hashes, F.when(n >= 2, two).otherwise(F.array()))
    return F.array_distinct(hashes)


def similar_pairs(names: DataFrame, col: str, max_distance: int = 2,
                  fold: bool = True) -> DataFrame:
    """Pairs (name_a, name_b) of distinct values of `col`, name_a < name_b in
    binary order, whose (lower-cased when `fold`) forms are within
    `max_distance` edits; distance is that edit distance."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    # Each distinct name gets a numeric id (checkpointed, so both sides of the
    # self-join see the same ids). Names then meet on a 64-bit hash of each
    # variant, so the shuffle carries two 8-byte numbers per variant instead of
    # long strings; a hash collision only adds a candidate pair, which the
    # distance check on the real names rejects.
    spark = names.sparkSession
    ensure_checkpoint_dir(spark)
    base = (names.where(F.col(col).isNotNull()).select(F.col(col).alias("name")).distinct()
            .withColumn("form", F.lower("name") if fold else F.col("name"))
            .withColumn("nid", F.monotonically_increasing_id()).checkpoint())
    # A name has hundreds of variants, a long one thousands. Few names fit in one
    # partition, so they are dealt out first, and Spark, which takes the variants
    # for as small as the names, is told not to broadcast them.
    keyed = (base.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "nid")
             .select("nid", F.explode(_variant_hashes(F.col("form"), max_distance)).alias("vh")))
    left = keyed.select(F.col("nid").alias("nid_a"), "vh")
    right = keyed.select(F.col("nid").alias("nid_b"), "vh")
    pairs = left.hint("merge").join(right, "vh").where("nid_a < nid_b").select("nid_a", "nid_b").distinct()
    a = base.select(F.col("nid").alias("nid_a"), F.col("name").alias("_a"))
    b = base.select(F.col("nid").alias("nid_b"), F.col("name").alias("_b"))
    named = pairs.join(a, "nid_a").join(b, "nid_b").select(F.least("_a", "_b").alias("name_a"),
                                                           F.greatest("_a", "_b").alias("name_b"))
    form_a = F.lower("name_a") if fold else F.col("name_a")
    form_b = F.lower("name_b") if fold else F.col("name_b")
    dist = F.levenshtein(form_a, form_b, max_distance)
    return (named.select("name_a", "name_b", dist.alias("distance"))
            .where(F.col("distance") >= 0)
            .select("name_a", "name_b", F.col("distance").cast("int").alias("distance")))
