"""Line dedup: drop lines that several documents share, everywhere but in the first of them.

Lines are exploded and reduced to 128-bit hashes of their normalised form. One aggregation
keeps the smallest and largest document id of each hash: they differ exactly if two documents
hold the line, so no distinct count and no list of holders is needed, and a line found in a
third of all documents reaches the shuffle as one row per task. Only a higher threshold counts
distinct documents. Texts move once, when the
positions to drop come back to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.llm.common import with_results
from rowforge.llm.url_rules import LOWER, UPPER

BLANKS = " \t\n\v\f\r"


def normalised(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    trimmed = F.trim(line, F.lit(BLANKS))
    ascii_only = F.octet_length(trimmed) == F.char_length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, UPPER, LOWER))


def drop_shared_lines(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 10, min_documents: int = 2
) -> DataFrame:
    """``docs`` with shared lines dropped from the text, and ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters (normalised) that ``min_documents`` or more documents hold
    stays, with all its repeats, in the document with the smallest id, and goes from all
    others. Shorter lines stay. ``n_lines`` counts the lines before dropping. A null text is
    one empty line and becomes empty. Rows that share an id are one document; rows without
    an id keep all their lines. Other columns pass through.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_column).alias("id"),
        F.xxhash64(text_column).alias("text_hash"),
    )
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    lines = (
        rows.where(F.col("id").isNotNull())
        .select("id", "text_hash", F.posexplode(F.split(text, "\n")).alias("position", "line"))
        .select("id", "text_hash", "position", normalised(F.col("line")).alias("line"))
        .where(F.char_length("line") >= min_chars)
        .select("id", "text_hash", "position", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    )
    if min_documents < 2:
        raise ValueError("a line is shared by two documents at least")
    first = F.min("id").alias("first_id")
    if min_documents == 2:
        held = lines.groupBy("h1", "h2").agg(first, F.max("id").alias("last_id")).where("first_id != last_id")
    else:
        holders = lines.select("h1", "h2", "id").distinct()
        held = holders.groupBy("h1", "h2").agg(first, F.count("id").alias("holders")).where(F.col("holders") >= min_documents)
    shared = held.select("h1", "h2", "first_id")
    # The constant third key makes the join shuffle both sides itself; only such a join has
    # its hot keys split by adaptive execution, and a widespread line is a hot key.
    dropped = (
        lines.withColumn("zero", F.pmod("h1", F.lit(1)))
        .join(shared.withColumn("zero", F.pmod("first_id", F.lit(1))), ["h1", "h2", "zero"])
        .where(F.col("id") > F.col("first_id"))
        .groupBy("id", "text_hash")
        .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    )
    joined = rows.join(dropped, ["id", "text_hash"], "left").withColumn("lines", F.split(text, "\n"))
    # What stays are the runs between dropped positions.
    bounds = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    runs = F.expr(
        "flatten(transform(sequence(0, size(bounds) - 2), "
        "i -> slice(lines, bounds[i] + 2, bounds[i + 1] - bounds[i] - 1)))"
    )
    joined = joined.withColumn("bounds", bounds)
    return with_results(
        joined,
        "row",
        {
            text_column: F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(runs, "\n")),
            "n_lines": F.size("lines").cast("long"),
            "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long"),
        },
    )
