"""Writes pages as WARC archives and reads archives back as one nested row per capture.

Spark's text writer and reader do the file work, with the blank line that ends a WARC
record as their separator. Archives are therefore written by any number of tasks with
Spark's commit protocol, to any storage that Spark reaches, and read as streams: a task
holds one record at a time, never a file.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from launchlake.sources.store import Work

_END = "\r\n\r\n"
# Copies of one payload are spread over this many join keys.
_SPREAD = 16

_RECORD = (
    "type string, record_id string, concurrent_to array<string>, refers_to string, target_uri string, "
    "payload_bytes bigint, payload_digest string, fields array<struct<name: string, value: string>>"
)


def _id(kind: str, *parts: Column) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A whole record but for the blank line after it; headers without a value are left out."""
    named = {"WARC-Record-ID": record_id, **headers, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " ")) for name, value in named.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), *lines), F.lit(_END), block)


def find_revisits(pages: DataFrame, min_bytes: int = 100) -> DataFrame:
    """``page_id``, ``digest`` and ``first`` of the pages whose payload a page with a smaller id has too."""
    seen = pages.where(F.octet_length("payload") >= min_bytes).select("page_id", F.sha2("payload", 256).alias("digest"))
    groups = seen.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    parts = F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("part")
    part = F.pmod(F.xxhash64("page_id"), F.lit(_SPREAD)).cast("int")
    found = seen.withColumn("part", part).join(groups.select("digest", "first", parts), ["digest", "part"])
    return found.where("page_id > first").select("page_id", "digest", "first").distinct()


def write_archives(pages: DataFrame, path: str, captured_at: str = "2000-01-01T00:00:00Z") -> None:
    """Writes a request, a response or revisit, and a metadata record per row of ``pages``
    (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``, a new folder.

    Of pages with equal payloads of at least 100 bytes, that with the smallest ``page_id`` is a
    response and the others are revisits of it, without payload. Rows that repeat that id with
    that payload are responses too. A null ``html`` is an empty payload; a page without id is a
    response that nothing revisits. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
    revisits = find_revisits(pages).select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first")
    digest = F.sha2("payload", 256)
    pages = pages.withColumn("digest", digest).join(revisits, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    page, first = F.col("page_id"), F.col("first")
    common = {"WARC-Date": F.lit(captured_at), "WARC-Target-URI": F.col("url")}
    capture = _id("capture", page, F.col("digest"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit(_END))
    answer = {**common, "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")), "Content-Type": F.lit("application/http;msgtype=response")}
    same = {**answer, "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), "WARC-Refers-To": _id("capture", first, F.col("digest"))}
    beside = {**common, "WARC-Concurrent-To": capture}
    request = _record("request", _id("request", page, F.col("digest")), {**beside, "Content-Type": F.lit("application/http;msgtype=request")}, F.lit(f"GET / HTTP/1.1{_END}"))
    response = F.when(first.isNull(), _record("response", capture, answer, F.concat(http, "payload"))).otherwise(_record("revisit", capture, same, http))
    about = F.concat_ws("\r\n", F.concat(F.lit("page-id: "), page.cast("string")), F.concat(F.lit("revisit-of-page: "), first.cast("string")))
    metadata = _record("metadata", _id("metadata", page, F.col("digest")), {**beside, "Content-Type": F.lit("application/warc-fields")}, about)
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").text(path)


def _parse(header: bytes, block: bytes) -> dict:
    """One record's row; the digest of a payload is worked out from its bytes, never taken from the header."""
    named: dict[str, list[str]] = {}
    for line in header.decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        named.setdefault(name.strip().lower(), []).append(value.strip())
    one = lambda name: named.get(name, [None])[0]
    kind, content, fields, payload = one("warc-type"), one("content-type") or "", [], block
    if content.startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        block = top
    if content.startswith("application/http") or content.startswith("application/warc-fields"):
        pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n") if ":" in line)
        fields = [{"name": a.strip().lower(), "value": b.strip()} for a, _, b in pairs]
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":  # the payload stands in the record it refers to
        size = next((int(f["value"]) for f in fields if f["name"] == "content-length" and f["value"].isdigit()), None)
        digest = (one("warc-payload-digest") or "").partition(":")[2] or None
    return {
        "type": kind, "record_id": one("warc-record-id"), "concurrent_to": named.get("warc-concurrent-to", []),
        "refers_to": one("warc-refers-to"), "target_uri": one("warc-target-uri"), "payload_bytes": size,
        "payload_digest": digest, "fields": fields, "payload": payload,
    }


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """One row per record of the gzipped archives under ``path``: ``type``, ``record_id``,
    ``concurrent_to``, ``refers_to``, ``target_uri``, size and SHA-256 of the payload, and the
    ``fields`` of its HTTP header or metadata; ``payloads`` adds the ``payload`` itself.

    Records are cut by their declared length, so payloads may hold anything. An archive that
    breaks off, or that holds something else, raises an error.
    """
    schema = _RECORD + ", payload binary" * payloads
    lines = spark.read.option("lineSep", _END).option("pathGlobFilter", "*.gz").text(path)
    lines = lines.select(F.col("value").cast("binary"), F.col("_metadata.file_path").alias("file"))
    blank = _END.encode()

    def parse(batches):
        kind = None
        buffer, needed, at = bytearray(), 0, None

        def ready():
            nonlocal needed
            while len(buffer) >= needed and (end := buffer.find(blank)) >= 0:
                header = bytes(buffer[:end])
                if not header.startswith(b"WARC/"):
                    raise ValueError(f"no WARC record where one should start in {at}")
                size = next(int(x.split(b":")[1]) for x in header.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                needed = end + 4 + size + 4
                if len(buffer) < needed:
                    return
                yield _parse(header, bytes(buffer[end + 4 : end + 4 + size]))
                del buffer[:needed]
                needed = 0

        for batch in batches:
            rows = []
            for value, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if file != at:
                    if buffer:
                        raise ValueError(f"{at} breaks off within a record")
                    at = file
                buffer += value + blank
                rows += ready()
            if not payloads:
                for row in rows:
                    del row["payload"]
            kind = kind or _arrow_schema(payloads)
            yield pa.RecordBatch.from_pylist(rows, kind)
        if buffer:
            raise ValueError(f"{at} breaks off within a record")

    return lines.mapInArrow(parse, schema)


def _arrow_schema(payloads: bool) -> pa.Schema:
    text, pair = pa.string(), pa.struct([("name", pa.string()), ("value", pa.string())])
    columns = [("type", text), ("record_id", text), ("concurrent_to", pa.list_(text)), ("refers_to", text), ("target_uri", text)]
    columns += [("payload_bytes", pa.int64()), ("payload_digest", text), ("fields", pa.list_(pair))]
    return pa.schema(columns + [("payload", pa.binary())] * payloads)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit record: structs ``response``, ``request`` and ``metadata``.

    A request or metadata record belongs to a capture when either names the other, or both name
    the same record, as concurrent. Of several, the one with the smallest id is taken; what no
    record names is null. Requests and metadata of no capture are left out.
    """
    records = Work(records.sparkSession, "captures").materialize(records, "records")
    names = F.array_distinct(F.concat(F.array("record_id"), "concurrent_to"))
    answers = records.where(F.col("type").isin("response", "revisit"))
    parts = records.where(F.col("type").isin("request", "metadata"))
    whole = F.struct("record_id", *[c for c in records.columns if c != "record_id"])
    named = answers.select(F.col("record_id").alias("capture"), F.explode(names).alias("id")).distinct()
    joined = named.join(parts.select(F.explode(names).alias("id"), "type", whole.alias("part")), "id")
    found = joined.groupBy("capture").agg(
        *[F.min(F.when(F.col("type") == kind, F.col("part"))).alias(kind) for kind in ("request", "metadata")]
    )
    return answers.select(whole.alias("response")).join(found, F.col("response.record_id") == F.col("capture"), "left").drop("capture")


def field(record: Column, name: str) -> Column:
    """The first value of a header or metadata field of a record, null if it has none."""
    return F.get(F.filter(record["fields"], lambda f: f["name"] == name), 0)["value"]
