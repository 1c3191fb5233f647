"""WARC archives, and a store that keeps every payload once under its SHA-256 digest.

Archives are ordinary ``.warc`` record streams written and read by Spark's text
source, with records instead of lines.  The store keeps exact record headers in
one table and payloads in another; joining them gives the original records.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consentlake.llm.staging import stored
from consentlake.sources.tables import table_path
from consentlake.workspace import run_folder

#: Shorter payloads are written again each time, as a reference would be as long.
LEAST_SHARED = 100
RECORDS_PER_FILE = 50_000
VERSION, BREAK, END = "WARC/1.1\r\n", "\r\n", "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
ID = "urn:x-page:"


def field(header: Column, name: str) -> Column:
    """Value of a named field of a header column, NULL if it lacks the field."""
    value = F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.when(value != "", value)


def page_records(pages: DataFrame) -> DataFrame:
    """One WARC record per page: its header and its block.

    ``pages`` has page_id (unique), url and html; NULL html is an empty payload
    and a NULL url leaves out the address.  Of equal payloads of at least
    LEAST_SHARED bytes, the page with the smallest id holds the payload and the
    others refer to it.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (
        hashed.where(F.octet_length("html") >= LEAST_SHARED)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    )
    linked = hashed.join(stored(shared, "shared_payloads"), "digest", "left")
    revisit = F.coalesce(F.col("first") < F.col("page_id"), F.lit(False))
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    address = F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A"), F.lit(BREAK))
    header = F.concat(
        F.lit(VERSION + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{BREAK}WARC-Record-ID: <{ID}"), "page_id", F.lit(f">{BREAK}"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{ID}"), "first", F.lit(f">{BREAK}"))).otherwise(""),
        F.coalesce(address, F.lit("")),
        F.lit("WARC-Date: "), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{BREAK}WARC-Payload-Digest: sha256:"), "digest",
        F.lit(f"{BREAK}Content-Type: application/http; msgtype=response{BREAK}Content-Length: "), F.octet_length(block), F.lit(END),
    )
    return linked.select(header.alias("header"), block.alias("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Writes header and block columns as gzipped WARC files in a new folder."""
    lines = records.select(F.concat("header", "block"))
    lines.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Header and block of every record of the WARC files in a folder.

    Files are cut wherever a record seems to begin.  A payload can hold such a
    place itself, so pieces that are shorter than their header says are joined
    again with those that follow.
    """
    value = F.when(F.startswith("value", F.lit(VERSION)), F.substring("value", len(VERSION) + 1, 1 << 30)).otherwise(F.col("value"))
    pieces = spark.read.option("lineSep", END + VERSION).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("at"), value.alias("value"),
    )
    head = F.substring_index("value", END, 1)
    wanted = F.octet_length(head) + len(END) + F.coalesce(field(F.concat(F.lit(BREAK), head), "Content-Length").cast("long"), F.lit(0))
    sizes = pieces.select("file", "part", "at", F.octet_length("value").alias("size"), wanted.alias("wanted"))
    cut = stored(sizes.where("size < wanted").select("file").distinct(), "cut_files")
    whole = pieces
    if not cut.isEmpty():
        again = stored(pieces.join(cut, "file", "left_semi"), "cut_records")
        measured = again.select("file", "part", "at", F.octet_length("value").alias("size"), wanted.alias("wanted"))
        starts = measured.groupBy("file").applyInPandas(record_starts, "at long, start long")
        joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x["value"]), END + VERSION)
        mended = again.join(starts, "at").groupBy("start").agg(joined.alias("value"))
        whole = pieces.join(cut, "file", "left_anti").select("value").union(mended.select("value"))
    length = field(F.concat(F.lit(BREAK), head), "Content-Length").cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length(head) + len(END) + 1, length).cast("string")
    return whole.select(F.concat(F.lit(VERSION), head, F.lit(END)).alias("header"), block.alias("block"))


def record_starts(pieces: pd.DataFrame) -> pd.DataFrame:
    """For each piece of a file, the piece that its record begins with; sizes only, no payloads."""
    pieces, starts, missing = pieces.sort_values(["part", "at"]), [], 0
    for at, size, wanted in pieces[["at", "size", "wanted"]].itertuples(index=False):
        if missing <= 0:
            start, missing = at, wanted - size
        else:
            missing -= len(END + VERSION) + size
        starts.append(start)
    return pd.DataFrame({"at": pieces["at"], "start": starts})


def archive(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stores records as two tables: exact headers, and each payload once.

    ``headers`` has the WARC header, the HTTP header of the block and the digest
    of the payload; a record without block has the digest that its header
    declares.  ``payloads`` has digest, payload and n_bytes; the digest is
    always computed from the bytes, so a record whose payload was damaged does
    not find, or spoil, the sound one, and ``intact`` is false for it.
    """
    http = F.when(F.col("block") == "", "").otherwise(F.concat(F.substring_index("block", END, 1), F.lit(END)))
    payload = F.substring(F.col("block").cast("binary"), F.octet_length("http") + 1, F.octet_length("block")).cast("string")
    declared = F.regexp_replace(field(F.col("header"), "WARC-Payload-Digest"), "^sha256:", "")
    split = records.withColumn("http", http).select("header", "http", declared.alias("declared"), payload.alias("payload"))
    own = F.when(F.col("http") == "", F.col("declared")).otherwise(F.sha2("payload", 256))
    split = stored(split.withColumn("digest", own), "records")
    payloads = split.where("http <> ''").select("digest", "payload").dropDuplicates(["digest"])
    headers = split.select("header", "http", "digest", (F.col("digest") == F.col("declared")).alias("intact"))
    return stored(headers, "headers"), stored(payloads.withColumn("n_bytes", F.octet_length("payload").cast("long")), "payloads")


def restore(headers: DataFrame, payloads: DataFrame) -> DataFrame:
    """The original records, byte for byte, from the two tables."""
    block = F.when(F.col("http") == "", "").otherwise(F.concat("http", "payload"))
    return headers.join(payloads, "digest", "left").select("header", block.alias("block"))


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to WARC files, reads them into the payload store, and lists what it holds for each page."""
    path = run_folder(spark, "warc", tables_dir)
    write_warc(page_records(spark.read.parquet(table_path(tables_dir, "pages"))), path)
    headers, payloads = archive(read_warc(spark, path))
    number = lambda name: F.regexp_extract(field(F.col("header"), name), rf"<{ID}(-?\d+)>", 1).cast("long")
    return headers.join(payloads.select("digest", "n_bytes"), "digest").select(
        number("WARC-Record-ID").alias("page_id"),
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        field(F.col("header"), "WARC-Type").alias("record_type"),
        number("WARC-Refers-To").alias("refers_to"),
    )
