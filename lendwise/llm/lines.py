"""Drop lines that an earlier document holds already.

Lines travel as hashes with their document and position. They are partitioned
by ranges of the hash and sorted by document and position, so the first row of
a run names the document that keeps the line. The result is a bitmap of kept
lines per document, not text.

A line in a third of all documents would fill one partition. So each hash is
first dealt over salted parts, whose first documents then meet; the rows that
have already lost are spread again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.llm.columns import lower_ascii, unused_name

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACES = "\t\n\x0b\x0c\r "
SALTS = 64


def line_bitmaps(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", least_chars: int = 10
) -> DataFrame:
    """Bitmaps of the lines that documents keep: ``row_key`` and ``chunks``.

    ``row_key`` hashes a row's id and text. A chunk covers 64 lines: its
    number, and ``keep`` with a bit for each line, the first line lowest.
    Chunks and documents that keep all their lines are left out.

    Lines are compared without white space at their ends and with A-Z in lower
    case. A line of ``least_chars`` characters or more stays only in the document
    with the smallest id that holds it, where its repeats stay too. A null id is
    the smallest; rows that share an id count as one document.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(id_column, text).alias("row_key"),
        F.posexplode(F.split(text, "\n")).alias("position", "line"),
    )
    hashed = (
        lines.withColumn("line", lower_ascii(F.btrim("line", F.lit(SPACES))))
        .where(F.char_length("line") >= least_chars)
        .select(
            F.xxhash64("line").alias("hash"),
            F.xxhash64(F.lit(1), "line").alias("check"),
            F.pmod(F.xxhash64("id"), F.lit(SALTS)).alias("part"),
            "id",
            "row_key",
            "position",
        )
    )

    def lost(key: list[str]):
        first = F.first("id").over(Window.partitionBy(*key).orderBy("id", "position"))
        return ~F.col("id").eqNullSafe(first)

    key = ["hash", "check", "part"]
    spread = F.pmod(F.xxhash64("row_key", "position"), F.lit(1024)) + 1
    settled = (
        hashed.repartitionByRange(partitions, *key)
        .withColumn("lost", lost(key))
        .withColumn("part", F.when(F.col("lost"), spread).otherwise(F.lit(0)))
        .withColumn("lost", F.col("lost") | lost(key))
    )
    bit = F.expr("shiftleft(1L, position % 64)")
    return (
        settled.where("lost")
        .repartition("row_key")
        .groupBy("row_key", F.expr("position div 64").alias("chunk"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("keep"))
        .groupBy("row_key")
        .agg(F.collect_list(F.struct("chunk", "keep")).alias("chunks"))
    )


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Apply ``line_bitmaps`` to the same documents.

    Returns the documents with the kept lines as their text, joined by line
    feeds, and struct column ``line_counts`` (``total``, ``dropped``), which replaces a
    column of that name. A null text stays null and counts as one empty line.
    """
    dropped = F.expr(
        "flatten(transform(chunks, c -> filter(sequence(64 * c.chunk, 64 * c.chunk + 63),"
        " p -> shiftright(c.keep, cast(p % 64 as int)) & 1 = 0)))"
    )
    key, gone, lines = (unused_name(docs, name) for name in ("row_key", "dropped", "lines"))
    rows = docs.select(*[c for c in docs.columns if c.lower() != "line_counts"], F.xxhash64(id_column, text).alias(key))
    bitmaps = bitmaps.select(F.col("row_key").alias(key), dropped.alias(gone))
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), F.col(gone))
    whole = F.col(gone).isNull()
    return (
        rows.join(bitmaps, key, "left")
        .withColumn(lines, F.split(F.col(text), "\n"))
        .withColumn(
            "line_counts",
            F.struct(
                F.when(F.col(text).isNull(), 1).otherwise(F.size(lines)).cast("long").alias("total"),
                F.when(whole, 0).otherwise(F.size(gone)).cast("long").alias("dropped"),
            ),
        )
        .withColumn(
            text,
            F.when(whole, F.col(text)).otherwise(
                F.array_join(F.transform(kept, lambda i: F.get(lines, i.cast("int"))), "\n")
            ),
        )
        .drop(key, gone, lines)
    )
