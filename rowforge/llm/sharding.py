"""Sharding by extendible hashing: a directory of hash prefixes, split only where a shard is too large.

Rows are placed by the leading bits of a 64-bit hash. A prefix whose rows exceed the byte
limit is split on one more bit, and only that one, until every shard fits. Byte counts are
aggregated once at a fine prefix; the splits then work on that small table, which never
leaves the cluster. The directory has about two entries per full shard.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.llm.common import stored, with_results

# Directories of up to this many shards are copied to every task.
BROADCAST_SHARDS = 100_000
DEEPEST = 63


def _prefix(hash_value: Column, bits: int | Column) -> Column:
    """The leading ``bits`` of a non-negative 63-bit hash."""
    return F.call_function("shiftright", hash_value, (F.lit(DEEPEST) - bits).cast("int"))


def shard_directory(sizes: DataFrame, byte_limit: int) -> DataFrame:
    """(depth, prefix, shard_bytes, shard_rows) of every shard of ``sizes`` (hash, bytes).

    Every shard holds at most ``byte_limit`` bytes, unless all its rows have one hash.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(1, total / byte_limit))) - 1)
    done = []
    left = sizes
    while True:
        fine = min(DEEPEST, depth + 6)
        counts = stored(
            left.groupBy(_prefix(F.col("hash"), F.lit(fine)).alias("fine"))
            .agg(
                F.sum("bytes").alias("bytes"),
                F.count(F.lit(1)).alias("rows"),
                (F.min("hash") == F.max("hash")).alias("single"),
            ),
            "shard_directory",
        )
        for bits in range(depth, fine + 1):
            shards = counts.groupBy(F.call_function("shiftright", "fine", F.lit(fine - bits)).alias("prefix")).agg(
                F.sum("bytes").alias("shard_bytes"),
                F.sum("rows").alias("shard_rows"),
                (F.every("single") & (F.count(F.lit(1)) == 1)).alias("single"),
            )
            shards = stored(
                shards.select(
                    F.lit(bits).alias("depth"),
                    "prefix",
                    "shard_bytes",
                    "shard_rows",
                    ((F.col("shard_bytes") <= byte_limit) | F.col("single")).alias("fits"),
                ),
                "shard_directory",
            )
            done.append(shards.where("fits").drop("fits"))
            split = shards.where(~F.col("fits")).select("prefix")
            if split.isEmpty():
                return reduce(DataFrame.unionByName, done)
            at = F.call_function("shiftright", "fine", F.lit(fine - bits))
            counts = counts.withColumn("prefix", at).join(split, "prefix", "left_semi").drop("prefix")
        left = left.withColumn("prefix", _prefix(F.col("hash"), F.lit(fine))).join(split, "prefix", "left_semi").drop("prefix")
        depth = fine + 1


def assign_shards(
    docs: DataFrame, byte_limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``shard`` (its hash prefix in binary), ``shard_depth``, ``shard_bytes`` and ``shard_rows``.

    A row counts its text's UTF-8 bytes, a null text none. Rows are placed by a hash of id
    and text: rows that agree in both share a shard whatever its size, all others can be
    parted. An empty table gives no shards. Other columns pass through, and a column named
    as a result is replaced. Write the result with ``write_shards``.
    """
    placed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(id_column, text_column).bitwiseAND(F.lit(2**63 - 1)).alias("hash"),
    )
    size = F.coalesce(F.octet_length(F.col("row")[text_column]), F.lit(0)).cast("long")
    directory = stored(shard_directory(placed.select("hash", size.alias("bytes")), byte_limit), "shard_directory")
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # at most 64 of them
    directory = directory.withColumnRenamed("depth", "d").withColumnRenamed("prefix", "p")
    if directory.count() <= BROADCAST_SHARDS:
        directory = F.broadcast(directory)
    # A hash is in the directory at exactly one depth.
    entries = [F.struct(F.lit(d).alias("d"), _prefix(F.col("hash"), F.lit(d)).alias("p")) for d in depths]
    entries = F.array(*entries) if entries else F.array().cast("array<struct<d:int,p:bigint>>")
    found = (
        placed.withColumn("entry", F.explode(entries))
        .withColumn("d", F.col("entry.d"))
        .withColumn("p", F.col("entry.p"))
        .join(directory, ["d", "p"])
    )
    return with_results(
        found,
        "row",
        {
            "shard": F.when(F.col("d") == 0, "").otherwise(F.expr("lpad(bin(p), d, '0')")),
            "shard_depth": F.col("d"),
            "shard_bytes": F.col("shard_bytes"),
            "shard_rows": F.col("shard_rows"),
        },
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the rows as Parquet under ``path``, a folder per shard with its rows in one file."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
