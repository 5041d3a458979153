"""Dealing records into weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, larger on average for a heavier
shard, and the record goes to the shard with the largest.  The choice depends on
the key and the shards alone, so the same key always meets the same shard, and
one more shard takes its share of records from all others while no record moves
between those.  Shard sizes follow the weights as closely as chance allows.

Records with a null key share one shard.  Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.numbering import numbered

SHARDS = 16


def _draw(key: Column, shard: Column, weight: Column) -> Column:
    """A shard's number for a key: weight / -ln(u), with u uniform in (0, 1) by hash."""
    u = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / F.lit(2.0**53)
    return F.struct((-weight / F.log(u)).alias("draw"), shard.alias("shard"))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard, from 0, that ``key`` belongs to; ``weights`` has one above 0 for each."""
    all_weights = F.array(*[F.lit(float(w)) for w in weights])
    return F.array_max(F.transform(all_weights, lambda w, i: _draw(key, i.cast("int"), w))).getField("shard")


def with_shard(
    docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id", order: str | None = None
) -> DataFrame:
    """``docs`` with their ``shard`` (replacing a column of that name), dealt so that a file holds few shards.

    With ``order``, each shard's rows are sorted by that column, from file to file.
    """
    dealt = docs.withColumn("shard", shard_of(F.col(key), weights))
    return dealt.orderBy("shard", order) if order else dealt.hint("rebalance", "shard")


def shard_listing(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Shard and place in it (``slot``, gapless from 0) of every document, among equal shards.

    ``size`` is the text's UTF-8 length plus 1, ``text_crc32`` the CRC-32 of the
    text (0 without text), ``grown_shard`` the shard if there were one more.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, [1.0] * shards).alias("shard"),
        shard_of(key, [1.0] * (shards + 1)).alias("grown_shard"),
    )
    return numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
