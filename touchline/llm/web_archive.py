"""Web archives (WARC): writing pages as records and reading records back from file splits.

A file can be read in many splits, and a payload may itself hold the text that
opens a record.  So every place with that text is only a candidate: it names
the offset where its successor would start.  Pointer jumping from the start of
each file then keeps the candidates that the chain of records really reaches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.work import stored
from touchline.sources.store import work_path
from touchline.sources.tables import read_table

MAGIC = "WARC/1.0\r\n"
CRLF = "\r\n"
SHARED_BYTES = 100  # equal payloads from this size on are stored once
DATE = "2026-01-01T00:00:00Z"  # fixed, so that a rerun writes the same bytes


def archive_records(pages: DataFrame) -> DataFrame:
    """One record per page as text: ``record``.

    Of equal payloads of ``SHARED_BYTES`` or more, the page with the smallest
    id is stored as a response and the others as revisits that name it.  A null
    html is an empty payload.  Pages without an id are always responses.
    """
    payload = F.coalesce("html", F.lit(""))
    size, digest = F.octet_length(payload), F.sha2(payload, 256)
    rows = pages.select("page_id", "url", payload.alias("payload"), size.alias("size"), digest.alias("digest"))
    shared = (rows.where((F.col("size") >= SHARED_BYTES) & F.col("page_id").isNotNull())
              .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"))
    rows = rows.join(stored(shared.drop("n"), "shared-payloads"), "digest", "left")
    revisit = F.coalesce((F.col("size") >= SHARED_BYTES) & (F.col("page_id") > F.col("first_id")), F.lit(False))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(CRLF + "WARC-Record-ID: <urn:page:"), page, F.lit(">" + CRLF + f"WARC-Date: {DATE}"
                                                                + CRLF + "WARC-Target-URI: "), uri,
        F.when(revisit, F.concat(F.lit(CRLF + "WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"),
                                 F.lit(">"))).otherwise(""),
        F.lit(CRLF + "WARC-Payload-Digest: sha256:"), "digest",
        F.lit(CRLF + "WARC-Payload-Length: "), F.col("size").cast("string"),
        F.lit(CRLF + "Content-Length: "), F.when(revisit, "0").otherwise(F.col("size").cast("string")),
        F.lit(CRLF + CRLF))
    return rows.select(F.concat(head, F.when(revisit, "").otherwise(F.col("payload"))).alias("record"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write ``pages`` as uncompressed WARC files under ``path``; each record ends with two line breaks."""
    archive_records(pages).write.option("lineSep", CRLF + CRLF).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Files cut at every opening text, read in splits: file, split, at (offset inside the split), value (bytes)."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        split, at = None, 0
        for batch in batches:
            places = []
            for key, value in zip(zip(batch["file"], batch["split"]), batch["value"]):
                split, at = (key, 0) if key != split else (split, at)
                places.append(at)
                at += len(value) + len(MAGIC)
            yield batch.assign(at=places)

    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                    F.col("value").cast("binary").alias("value"))
            .mapInPandas(place, "file string, split long, value binary, at long"))


def _head(value: Column) -> Column:
    """Bytes before the first empty line, however far away it is."""
    return F.substring_index(value.cast("string"), CRLF + CRLF, 1).cast("binary")


def _header(value: Column, name: str) -> Column:
    """Value of a header field in the bytes before the first empty line; null where it is missing."""
    head = F.decode(_head(value), "ISO-8859-1")
    found = F.regexp_extract(F.concat(F.lit(CRLF), head), rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
    return F.when(found != "", found)


def reachable(candidates: DataFrame) -> DataFrame:
    """Offsets (file, offset) that a chain of (offset -> next) reaches from offset 0 of each file.

    Each pass marks the targets of all marked places and doubles every jump,
    so a file of n records takes about log2(n) passes.
    """
    nodes = stored(candidates.select("file", "offset", F.col("next").alias("jump"), (F.col("offset") == 0).alias("hit")),
                   "record-chain")
    marked = nodes.where("hit").count()
    while True:
        targets = nodes.where("hit").select("file", F.col("jump").alias("offset"), F.lit(True).alias("now"))
        further = nodes.select("file", F.col("offset").alias("jump"), F.col("jump").alias("beyond"))
        nodes = stored(nodes.join(targets, ["file", "offset"], "left").join(further, ["file", "jump"], "left")
                       .select("file", "offset", F.col("beyond").alias("jump"),
                               (F.col("hit") | F.col("now").isNotNull()).alias("hit")), "record-chain")
        now = nodes.where("hit").count()
        if now == marked:
            return nodes.where("hit").select("file", "offset")
        marked = now


def read_archives(spark: SparkSession, path: str, payload: str = "payload") -> DataFrame:
    """Records of the WARC files under ``path``: file, offset, type, record_id, refers_to, target_uri,
    stored_digest, stored_length and ``payload``.

    ``payload`` is a SQL expression over the column of that name, worked out
    where the file is read, so a caller that needs only a digest moves no
    payloads.  A payload that holds the opening text of a record itself comes
    in several pieces; only the pieces of such records are brought together.
    """
    pieces = _pieces(spark, path)
    size = F.octet_length("value") + len(MAGIC)
    sizes = pieces.groupBy("file", "split").agg(F.sum(size).alias("bytes"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # one row per split of a file; what precedes the first opening text has length 0, hence the shift
    bases = stored(sizes.select("file", "split", (F.coalesce(F.sum("bytes").over(earlier), F.lit(0)) - len(MAGIC))
                                .alias("base")), "splits")
    body = F.octet_length(_head(F.col("value"))) + len(CRLF + CRLF)
    length = F.expr("try_cast(content_length as bigint)")
    placed = (pieces.join(bases, ["file", "split"]).withColumn("offset", F.col("base") + F.col("at"))
              .where("offset >= 0").drop("base", "at", "split")
              .withColumn("content_length", _header(F.col("value"), "Content-Length"))
              .withColumn("length", length).withColumn("body", body))
    ends = F.col("offset") + len(MAGIC) + F.col("body") + F.col("length") + 4
    whole = F.octet_length("value") == F.col("body") + F.col("length") + 4
    inner = F.expr("substring(value, body + 1, length)").alias("payload")
    heads = [_header(F.col("value"), name).alias(alias) for name, alias in (
        ("WARC-Type", "type"), ("WARC-Record-ID", "record_id"), ("WARC-Refers-To", "refers_to"),
        ("WARC-Target-URI", "target_uri"), ("WARC-Payload-Digest", "stored_digest"),
        ("WARC-Payload-Length", "stored_length"))]
    found = stored(placed.select("file", "offset", F.when(F.col("length") >= 0, ends).alias("next"),
                                 F.coalesce(whole, F.lit(False)).alias("whole"), "body", "length", *heads,
                                 F.when(whole, inner).alias("payload"))
                   .withColumn("payload", F.expr(payload)), "records")
    true = stored(found.join(reachable(found.where("next is not null")), ["file", "offset"], "left_semi"), "true-records")
    fields = ["file", "offset", "type", "record_id", "refers_to", "target_uri", "stored_digest", "stored_length", "payload"]

    # pieces between the start of a record with several pieces and its successor
    starts = true.where("not whole").select("file", "offset", F.col("offset").alias("start"), "next")
    last = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    owners = stored(found.select("file", "offset").join(starts, ["file", "offset"], "left")
                    .withColumn("start", F.last("start", True).over(last))
                    .withColumn("next", F.last("next", True).over(last))
                    .where("start <= offset and offset < next").drop("next"), "piece-owners")
    parts = F.array_sort(F.collect_list(F.struct("offset", "value")))
    joined = F.expr(f"aggregate(slice(parts, 2, size(parts)), parts[0].value, (a, p) -> concat(a, encode('{MAGIC}', "
                    "'UTF-8'), p.value))".replace("\r\n", "\\r\\n"))
    split = (placed.select("file", "offset", "value").join(owners, ["file", "offset"])
             .groupBy("file", F.col("start").alias("offset")).agg(parts.alias("parts"))
             .select("file", "offset", joined.alias("value"))
             .join(true.where("not whole").drop("payload"), ["file", "offset"])
             .withColumn("payload", F.expr("substring(value, body + 1, length)")).withColumn("payload", F.expr(payload)))
    return true.where("whole").select(fields).union(split.select(fields))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, read them back and report each page's record.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    A revisit reports the size and digest that its own header states.
    """
    spark = pages.sparkSession
    path = work_path(spark, "corpus", f"archive-{uuid.uuid4().hex}")
    write_archives(pages, path)
    records = read_archives(spark, path, "struct(octet_length(payload) as bytes, sha2(payload, 256) as digest)")

    def page(name: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({name}, 'urn:page:([0-9-]+)', 1) as bigint)")

    revisit = F.col("type") == "revisit"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(revisit, F.col("stored_length").cast("long")).otherwise(F.col("payload.bytes")).cast("long")
        .alias("payload_bytes"),
        F.when(revisit, F.regexp_extract("stored_digest", "sha256:(.*)", 1)).otherwise(F.col("payload.digest"))
        .alias("payload_digest"),
        F.col("type").alias("record_type"), page("refers_to").alias("refers_to"))


def pages_through_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the whole ``pages`` table through web archives."""
    return archive_round_trip(read_table(spark, data_dir, "pages"))
