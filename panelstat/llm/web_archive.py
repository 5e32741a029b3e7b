"""Web archives (WARC 1.1) without repeated payloads.

Of records with the same payload, the first is written as a ``response`` and
the others as ``revisit`` records that point to it.  Only headers are shuffled
to find out which is which; payloads go straight from the input into the
archive.  Reading resolves revisits by joining their headers to the responses.

Archives are written and read by Spark's own text source, so they may lie in
any store Spark reaches.  A compressed file can only be read from its start, so
files hold a limited number of records; uncompressed ones are read in parts.
All records name the archive's ``warcinfo`` record, which has a file of its own,
in their first header line.  Its id is new for each archive, so no payload holds
that line, and a reader finds the records by it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_BYTES = 100

_BREAK = "\r\n"
_FIELDS = {
    "page_id": ("Page-ID", "long"),
    "url": ("WARC-Target-URI", "string"),
    "record_type": ("WARC-Type", "string"),
    "payload_digest": ("WARC-Payload-Digest", "string"),
    "refers_to": ("Refers-To-Page-ID", "long"),
}


def _opening(archive: str) -> str:
    return f"WARC/1.1{_BREAK}WARC-Warcinfo-ID: <urn:uuid:{archive}>{_BREAK}"


def with_revisits(pages: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, ``payload_digest``, ``record_type`` and ``refers_to`` of each page.

    A page's payload is its ``html`` in UTF-8, empty if null.  Among equal
    payloads of ``min_bytes`` or more, the page with the smallest page_id is
    the response and the others revisit it.  Smaller payloads are all
    responses, and so are pages without a page_id, which nothing could refer
    to, and repeated rows of the page that is the response.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload.cast("binary"), 256).alias("payload_digest"))
    large = records.where((F.octet_length("payload") >= min_bytes) & F.col("page_id").isNotNull())
    repeated = (
        large.groupBy("payload_digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .select(F.col("payload_digest").alias("digest"), "original")
    )
    # Headers alone find the revisits; each page_id has one payload unless rows repeat it.
    headers = large.select("page_id", "payload_digest")
    revisits = (
        headers.join(repeated, F.col("payload_digest") == F.col("digest"))
        .where("page_id > original")
        .select(F.col("page_id").alias("later"), "digest", "original")
        .distinct()
    )
    same = (F.col("page_id") == F.col("later")) & (F.col("payload_digest") == F.col("digest"))
    kind = F.when(F.col("original").isNull(), "response").otherwise("revisit")
    return records.join(revisits, same, "left").select(
        "page_id", "url", "payload", "payload_digest", kind.alias("record_type"), F.col("original").alias("refers_to")
    )


def _record_id(*parts: Column) -> Column:
    """A record id that depends on ``parts``."""
    digest = F.sha2(F.concat_ws("/", *parts), 256)
    groups = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)), F.lit(""))


def write_archive(
    records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", compression: str = "gzip", records_per_file: int = 10_000
) -> str:
    """Write the rows of :func:`with_revisits` as WARC files in a new ``folder``; returns the archive's id.

    Every record holds the head of an HTTP response; revisits have nothing after
    it.  Line breaks in an address are written as ``%0D`` and ``%0A``.  ``date``
    is the capture time that all records state.  Rows that repeat a page's id
    and payload share a record id.
    """
    archive = str(uuid.uuid4())
    revisit = F.col("record_type") == "revisit"
    size = F.octet_length("payload").cast("string")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}"), _header("Content-Type", F.lit("text/html; charset=utf-8")), _header("Content-Length", size), F.lit(_BREAK))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    page, original = (F.col(c).cast("string") for c in ("page_id", "refers_to"))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(_opening(archive)),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", _record_id(F.lit(archive), page, F.col("payload_digest"))),
        _header("WARC-Date", F.lit(date)),
        _header("WARC-Target-URI", address),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Refers-To", F.when(revisit, _record_id(F.lit(archive), original, F.col("payload_digest")))),
        _header("Page-ID", page),
        _header("Refers-To-Page-ID", original),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", (F.octet_length(head) + F.octet_length(body)).cast("string")),
        F.lit(_BREAK),
        head,
        body,
    )
    about = f"software: panelstat{_BREAK}format: WARC File Format 1.1{_BREAK}"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<urn:uuid:{archive}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
        "Content-Length": str(len(about)),
    }
    info = _BREAK.join(["WARC/1.1", *[f"{name}: {value}" for name, value in fields.items()], "", about])
    rows = records.select(record.alias("value")).union(records.sparkSession.range(1).select(F.lit(info)))
    written = rows.write.option("lineSep", _BREAK * 2).option("compression", compression)
    written.option("maxRecordsPerFile", records_per_file).text(folder)
    return archive


def read_archive(spark: SparkSession, folder: str, archive: str) -> DataFrame:
    """The records of archive ``archive`` in ``folder``, with revisits resolved.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``
    (null for revisits), ``payload_bytes`` and ``payload_digest`` (bare hex
    SHA-256).  The last two are taken from the payload that was read; a revisit
    has those of the response it refers to.
    """
    split = spark.read.option("lineSep", _opening(archive)).text(folder).where("value != ''")
    end = F.expr(f"position('{_BREAK * 2}' in value)")
    # The payload follows the head of the HTTP response, which follows the record's own.
    head_end = F.expr(f"locate('{_BREAK * 2}', value, position('{_BREAK * 2}' in value) + 4)")
    header = F.concat(F.lit(_BREAK), F.substring("value", F.lit(1), end + 1))
    fields = {
        name: F.nullif(F.regexp_extract(header, rf"\r\n{field}: ([^\r\n]*)", 1), F.lit("")).cast(kind)
        for name, (field, kind) in _FIELDS.items()
    }
    rest = F.octet_length("value") - F.octet_length(F.substring("value", F.lit(1), head_end + 3))
    # The record ends with two line breaks, which aren't part of the payload.
    body = F.substring(F.col("value").cast("binary"), F.octet_length("value") - rest + 1, rest - 4).cast("string")
    records = split.select(*(value.alias(name) for name, value in fields.items()), body.alias("body")).where("record_type != 'warcinfo'")
    own = records.select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        F.when(F.col("record_type") == "response", F.col("body")).alias("payload"),
        F.octet_length("body").cast("long").alias("bytes"),
        F.when(F.col("record_type") == "response", F.sha2(F.col("body").cast("binary"), 256))
        .otherwise(F.regexp_replace("payload_digest", "^sha256:", ""))
        .alias("payload_digest"),
    )
    sizes = (
        own.where("record_type = 'response' and page_id is not null")
        .select(F.col("page_id").alias("original"), F.col("payload_digest").alias("digest"), F.col("bytes").alias("original_bytes"))
        .distinct()
    )
    found = own.join(sizes, (F.col("refers_to") == F.col("original")) & (F.col("payload_digest") == F.col("digest")), "left")
    return found.select(
        "page_id",
        "url",
        "record_type",
        "refers_to",
        "payload",
        F.when(F.col("record_type") == "response", F.col("bytes")).otherwise(F.col("original_bytes")).alias("payload_bytes"),
        "payload_digest",
    )
