"""Carrying a document table's other columns past an operator untouched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_key(doc_id: Column, text: Column) -> Column:
    """A number that tells documents apart by id and text. It is never null, so
    rows without an id, and different texts under one id, join with themselves
    alone; only rows equal in both share it."""
    return F.xxhash64(doc_id.cast("bigint"), text)


def packed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns doc_id, text and `others`, a struct of every other column under
    its own name, which can therefore never clash with an operator's columns."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                       F.struct(*(others or [F.lit(True).alias("none")])).alias("others"))


def unpacked(result: DataFrame, like: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The table of `packed` with the columns of `like`, in their order."""
    return result.select(*[
        F.col("doc_id").alias(c) if c == id_col else
        F.col("text").alias(c) if c == text_col else
        F.col("others").getField(c).alias(c) for c in like.columns])
