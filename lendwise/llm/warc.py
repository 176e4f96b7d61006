"""Write pages to WARC archives and read archives back.

A page whose payload another page has too is written as a revisit of the one
with the largest id. Archives are read in pieces between occurrences of the
format's version line. Such a line may also stand inside a payload, so each
piece is only a candidate record: its header says where its successor begins,
and only the chain of successors from the start of the file counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.columns import sha1_base32
from lendwise.session import materialize

VERSION_LINE = "WARC/1.1\r\n"
VERSION_LINES = (VERSION_LINE, "WARC/1.0\r\n")
BLANK_LINE = "\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    date: str = "2026-01-01T00:00:00Z",
    compression: str = "gzip",
) -> None:
    """Write one record per page to the new folder ``folder``.

    A null payload is empty. Pages with equal payloads revisit the one with the
    largest id; a null id is written as such and is never revisited unless no
    page with the payload has an id. Uncompressed archives (``none``) can be read
    by several tasks each.
    """
    rows = pages.select(
        F.col(id_column).cast("string").alias("name"),
        F.col(id_column).alias("id"),
        # No header line may look like a version line, so a URL that ends like one has its last digit escaped.
        F.regexp_replace(
            F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20\x7F]", "_"), r"(?<=WARC/1\.)1$", "%31"
        ).alias("url"),
        F.coalesce(payload, F.lit("")).alias("payload"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    latest = rows.groupBy("digest").agg(F.max("id").alias("latest"))
    rows = rows.join(latest, "digest")
    revisit = ~F.col("id").eqNullSafe(F.col("latest"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload").cast("string"),
        F.lit(BLANK_LINE),
    )
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    named = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    record = F.concat(
        F.lit(VERSION_LINE + "WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        named(F.col("id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        "url",
        F.lit("\r\nWARC-Payload-Digest: sha1:"),
        "digest",
        F.when(
            revisit,
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                named(F.col("latest")),
            ),
        ).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"),
        F.lit(BLANK_LINE),
        "block",
    )
    records = rows.withColumn("block", block).select(record.alias("value"))
    records.write.option("lineSep", BLANK_LINE).option("compression", compression).text(folder)


def _pieces(spark: SparkSession, folder: str, version_line: str) -> DataFrame:
    """What stands between version lines; ``turn`` orders the pieces of each part of a file.

    How files are cut into parts, and so the numbers, may differ between scans; the order doesn't.
    """
    text = spark.read.option("lineSep", version_line).text(folder)
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("turn"),
        "value",
    )


def _with_header(records: DataFrame) -> DataFrame:
    """Split ``value`` into header and content and read the header's fields."""
    end = F.instr("value", BLANK_LINE)
    field = lambda name, pattern: F.regexp_extract("header", rf"(?i)(?:^|\n){name}: *{pattern}", 1)
    whole = lambda column: F.when(column != "", column.cast("long"))
    return (
        records.withColumn("header", F.when(end > 0, F.expr(f"substring(value, 1, instr(value, '{_sql(BLANK_LINE)}') + 3)")))
        .withColumn("content", F.expr("substring(value, length(header) + 1)"))
        .withColumn("content_bytes", whole(field("Content-Length", r"(\d+)")))
        .withColumn("record_type", field("WARC-Type", r"(\w+)"))
        .withColumn("record_id", F.nullif(field("WARC-Record-ID", r"<([^>]*)>"), F.lit("")))
        .withColumn("page_id", whole(field("WARC-Record-ID", r"<urn:page:(-?\d+)>")))
        .withColumn("refers_to", whole(field("WARC-Refers-To", r"<urn:page:(-?\d+)>")))
        .withColumn("stated_digest", field("WARC-Payload-Digest", r"sha1:(\w+)"))
    )


def _sql(text: str) -> str:
    return text.replace("\r", "\\r").replace("\n", "\\n")


def _with_payload(records: DataFrame) -> DataFrame:
    """Size and digest of the payload: measured in a response, stated in a revisit."""
    http_end = F.expr(f"instr(content, '{_sql(BLANK_LINE)}')")
    stated = F.regexp_extract("content", r"(?i)^HTTP/(?s:.*?)\nContent-Length: *(\d+)", 1)
    payload = F.expr(f"substring(content, instr(content, '{_sql(BLANK_LINE)}') + 4, length(content))")
    revisit = F.col("record_type") == "revisit"
    ended = F.expr(f"substring(content, 1, length(content) - 4)")
    return (
        records.withColumn("content", ended)
        .withColumn("payload", F.when(http_end > 0, payload).otherwise(F.lit("")))
        .withColumn("payload_bytes", F.when(revisit, F.when(stated != "", stated.cast("long"))).otherwise(F.octet_length("payload").cast("long")))
        .withColumn("payload_digest", F.when(revisit, F.col("stated_digest")).otherwise(sha1_base32(F.col("payload"))))
    )


RECORD = ["record_type", "record_id", "page_id", "refers_to", "payload_bytes", "payload_digest"]


def _chain(table: pa.Table) -> pa.Table:
    """Keep the candidates that a file's start reaches, by jumping twice as far each time.

    ``place`` is a record's place among the file's pieces and ``last_place`` that of its last
    piece; a later one than its own means that its payload holds version lines.
    """
    table = table.sort_by([("part", "ascending"), ("turn", "ascending")])
    lengths = table["length"].to_numpy() + len(VERSION_LINE)
    ends = np.cumsum(lengths) - len(VERSION_LINE)  # nothing precedes the first version line
    starts = ends - lengths + len(VERSION_LINE)
    declared = table["declared"].fill_null(-1).to_numpy()
    count = len(starts)
    after = np.where(declared >= 0, starts + declared + len(VERSION_LINE), -1)
    jump = np.searchsorted(starts, after)
    last_end = ends[-1] + len(VERSION_LINE) if count else 0
    exact = (jump < count) & (starts[np.minimum(jump, count - 1)] == after)
    jump = np.where(exact, jump, np.where(after == last_end, count, count + 1))
    complete = jump <= count
    jump = np.append(jump, [count, count + 1])
    reached = np.zeros(count + 2, bool)
    reached[1 if count > 1 else count] = True
    hops = jump.copy()
    while True:
        more = reached.copy()
        more[hops[np.flatnonzero(reached)]] = True
        if (more == reached).all():
            break
        reached, hops = more, hops[hops]
    valid = np.flatnonzero(reached[:count] & complete)
    result = table.take(pa.array(valid)).drop_columns(["part", "turn", "length", "declared"])
    last = np.maximum(jump[valid] - 1, 0)
    return result.append_column("place", pa.array(valid)).append_column("last_place", pa.array(last))


def read_archives(spark: SparkSession, folder: str, version_lines: Sequence[str] = VERSION_LINES) -> DataFrame:
    """Read the records of all archives in ``folder``.

    Returns ``record_id``, ``page_id`` (null for records of other writers), ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (upper-case base32 SHA-1); for a revisit,
    the last two are those of the payload it refers to. Each file is read once for each of
    ``version_lines``, the versions that may occur. Bytes after a damaged record are skipped
    to the end of its file. An empty folder of archives gives no rows.
    """
    found = [_read_version(spark, folder, line) for line in version_lines]
    records = found[0]
    for more in found[1:]:
        records = records.union(more)
    return records


def _read_version(spark: SparkSession, folder: str, version_line: str) -> DataFrame:
    pieces = _pieces(spark, folder, version_line)
    candidates = _with_payload(_with_header(pieces)).select(
        "file",
        "part",
        "turn",
        F.octet_length("value").cast("long").alias("length"),
        (F.octet_length("header") + F.col("content_bytes") + len(BLANK_LINE)).cast("long").alias("declared"),
        *RECORD,
    )
    kind = ", ".join(f"{c} {t}" for c, t in candidates.dtypes if c in ("file", *RECORD))
    records = materialize(candidates.groupBy("file").applyInArrow(_chain, f"{kind}, place long, last_place long"), "archives")
    whole = records.where("place = last_place").select(*RECORD)
    split = records.where("place < last_place").select("file", "place", "last_place")
    if split.isEmpty():
        return whole
    # Payloads that hold version lines: put their pieces together again, found by their order in the file.
    inner = split.select("file", F.col("place").alias("record"), F.explode(F.sequence("place", "last_place")).alias("place"))
    in_order = Window.partitionBy("file").orderBy("part", "turn")
    placed = pieces.join(split.select("file").distinct(), "file", "left_semi").withColumn("place", F.row_number().over(in_order) - 1)
    joined = (
        placed.join(inner, ["file", "place"])
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("pieces"))
        .withColumn("value", F.array_join("pieces.value", version_line))
    )
    return whole.union(_with_payload(_with_header(joined)).select(*RECORD))
