"""WARC archives of web pages: writing captures, and assembling them when read.

A capture is three records: the request, the response and its metadata.  The
request and the metadata name the response in ``WARC-Concurrent-To``.  Large
payloads that several pages share are stored once, and the other pages get
revisit records.  Reading joins the records of a capture again and gives one
nested row for each.

Archives are written by Spark's text writer and read by its text reader with
the record boundary as line separator, so any file system works and
uncompressed files can be split.  A payload that holds the text of a record
boundary is stored in base64, which its transfer-encoding header says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teebox.sources.stages import run_folder, run_table
from teebox.sources.tables import read_table

LINE = "\r\n"
END = LINE + LINE
VERSION = "WARC/1.1"
BOUNDARY = END + VERSION + LINE
MIN_REVISIT_BYTES = 1000


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    return F.concat_ws(LINE, *(F.concat(F.lit(f"{name}: "), F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in fields))


def _record(kind: Column | str, fields: list[tuple[str, Column | str]], content: Column) -> Column:
    head = _lines(("WARC-Type", kind), *fields, ("Content-Length", F.octet_length(content)))
    return F.concat(F.lit(VERSION + LINE), head, F.lit(END), content)


def capture_records(pages: DataFrame, captured_at: Column | str = "1970-01-01T00:00:00Z") -> DataFrame:
    """``value``: the text of three WARC records for every page (``page_id, url, html``).

    Null html is an empty payload.  Of pages with equal payloads of at least
    ``MIN_REVISIT_BYTES``, the one with the largest ``page_id`` keeps the payload;
    rows without an id are revisits if another has one.  Line breaks in a
    url are percent-encoded.
    """
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    payload = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", url.alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    record_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                         F.md5(F.concat_ws(" ", "digest", "url").cast("binary")), F.lit(">"))
    page = page.withColumns({"id": record_id, "bytes": F.octet_length("payload")})
    kept = (
        page.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("kept_page"), F.max_by("id", "page_id").alias("kept_id"), F.count("*").alias("pages"))
        .where("pages > 1").drop("pages")
    )
    # Written first: Spark can split the payloads of a very common page only where the join doesn't also aggregate.
    kept = run_table(kept, "kept-payloads")
    revisits = F.col("kept_page").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept_page"))
    page = page.join(kept, "digest", "left").withColumn("again", revisits)

    at, uri = ("WARC-Date", captured_at), ("WARC-Target-URI", F.col("url"))
    concurrent = ("WARC-Concurrent-To", F.col("id"))
    own_id = lambda part: ("WARC-Record-ID", F.concat(F.lit(f"<urn:{part}:"), F.substring_index("id", "<urn:page:", -1)))
    request = _record("request", [own_id("request"), concurrent, at, uri, ("Content-Type", "application/http; msgtype=request")],
                      F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1" + END)))
    unsafe = F.contains("payload", F.lit(VERSION))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK" + LINE),
        _lines(("Content-Type", "text/html; charset=UTF-8"), ("Content-Transfer-Encoding", F.when(unsafe & ~F.col("again"), F.lit("base64")))),
        F.lit(END), F.when(F.col("again"), "").when(unsafe, F.base64(F.col("payload").cast("binary"))).otherwise(F.col("payload")))
    response = _record(F.when(F.col("again"), "revisit").otherwise("response"), [
        ("WARC-Record-ID", F.col("id")), at, uri, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Refers-To", F.when(F.col("again"), F.col("kept_id"))),
        ("WARC-Profile", F.when(F.col("again"), F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", "application/http; msgtype=response")], http)
    metadata = _record("metadata", [own_id("metadata"), concurrent, at, uri, ("Content-Type", "application/warc-fields")],
                       F.concat(_lines(("payloadBytes", F.col("bytes"))), F.lit(LINE)))
    return page.select(F.explode(F.array(request, response, metadata)).alias("value"))


def write_archives(pages: DataFrame, path: str, compression: str = "gzip", records_per_file: int = 300_000) -> None:
    """Write the pages' captures as WARC files under ``path``, which must not exist yet."""
    capture_records(pages).write.option("lineSep", END).option("maxRecordsPerFile", records_per_file).text(path, compression=compression)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One flat row per WARC record: its named fields, ``content`` and, for responses, ``payload``."""
    text = spark.read.option("lineSep", BOUNDARY).text(path)
    head = F.concat(F.lit(LINE), F.substring_index("value", END, 1), F.lit(LINE))
    parts = text.select(head.alias("head"), F.col("value").cast("binary").alias("data"))
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))
    skip = F.octet_length("head") - 2 * len(LINE) + len(END)
    parts = parts.select(
        field("WARC-Type").alias("type"), field("WARC-Record-ID").alias("record_id"), field("WARC-Concurrent-To").alias("concurrent_to"),
        field("WARC-Target-URI").alias("uri"), field("WARC-Date").alias("date"), field("WARC-Refers-To").alias("refers_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"),
        F.substring("data", skip + 1, field("Content-Length").cast("int")).cast("string").alias("content"))
    http_head = F.substring_index("content", END, 1)
    body = F.substring(F.col("content").cast("binary"), F.octet_length(http_head) + len(END) + 1, F.lit(2**31 - 1))
    decoded = F.when(F.lower(http_head).contains("content-transfer-encoding: base64"), F.unbase64(body.cast("string"))).otherwise(body)
    return parts.withColumn("payload", F.when(F.col("type") == "response", decoded))


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``request``, ``response`` (or revisit) and ``metadata``, joined by concurrent ids.

    ``copies`` counts captures that are the same in every field, as repeated
    input rows give.  A part that no record has is null.
    """
    part = F.struct(*(F.col(c) for c in records.columns))
    is_main = F.col("type").isin("response", "revisit")
    pick = lambda test, name: F.first(F.when(test, part), ignorenulls=True).alias(name)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        pick(F.col("type") == "request", "request"), pick(is_main, "response"), pick(F.col("type") == "metadata", "metadata"),
        F.count(F.when(is_main, 1)).alias("copies"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read these back, and report each page's record."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    records = read_records(spark, path)
    stored = F.col("payload").isNotNull()
    records = records.select("type", "record_id", "concurrent_to", "refers_to", "uri",
                             F.when(F.col("type") == "metadata", F.regexp_extract("content", r"payloadBytes: (\d+)", 1).cast("long"))
                             .when(stored, F.octet_length("payload").cast("long")).alias("payload_bytes"),
                             F.when(stored, F.sha1("payload")).otherwise(F.col("digest")).alias("digest"))
    page_of = lambda urn: F.regexp_extract(urn, r"^<urn:page:(-?\d*):", 1).try_cast("long")
    return assemble(records).select(
        page_of(F.col("capture_id")).alias("page_id"),
        F.coalesce("response.payload_bytes", "metadata.payload_bytes").alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        page_of(F.col("response.refers_to")).alias("refers_to"), F.col("response.uri").alias("url"),
        F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))).alias("copy"),
    )
