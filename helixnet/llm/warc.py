"""Web archives: write pages as WARC records, read archives back, and assemble captures.

A capture is one visit to a page. Archives hold it as separate records (the request, the
response or a revisit of an equal one, and metadata) that name each other in
``WARC-Concurrent-To``. Assembly follows those names and gives one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from helixnet.operators.graph import connected_components
from helixnet.session import cut_lineage

PAGES_PER_FILE = 20_000
BATCH_BYTES = 4 << 20

RECORD = ("record_id string, type string, concurrent_to array<string>, refers_to string, target_uri string, date string, "
          "digest string, payload_bytes long, fields map<string,string>, payload binary")


def sha1_base32(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base32: 32 characters of 5 bits."""
    def letter(digest: Column, i: Column) -> Column:
        # Five hexadecimal digits hold four letters.
        bits = F.conv(F.substring(digest, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("long")
        return F.substring(F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), F.floor(bits / F.pow(F.lit(32), 3 - i % 4)).cast("int") % 32 + 1, F.lit(1))

    # An array of one digest, so that it is computed once and not for every letter.
    digests = F.array(F.sha1(F.encode(text, "UTF-8")))
    return F.element_at(F.transform(digests, lambda d: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), lambda i: letter(d, i)), "")), 1)


def _record(kind: str, headers: dict[str, Column], body: Column) -> Column:
    """A WARC record without the two line ends that close it; headers with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in headers.items()]
    return F.concat(F.concat_ws("\r\n", F.lit(f"WARC/1.1\r\nWARC-Type: {kind}"), *lines,
                                F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string"))), F.lit("\r\n\r\n"), body)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   revisit_from: int = 0, pages_per_file: int = PAGES_PER_FILE) -> None:
    """Write every page as a request, a response or revisit, and a metadata record that keeps the key.

    Of pages with equal payloads of at least ``revisit_from`` bytes, that with the largest key
    is the response and the others revisit it. A null payload is empty; a null address is left
    out. Rows that repeat key and payload become one capture. Files are gzip-compressed.
    """
    rows = pages.select(F.coalesce(F.col(key).cast("string"), F.lit("")).alias("key"), F.col(key).alias("order"),
                        F.regexp_replace(F.col(url), r"[\r\n]+", "").alias("url"), F.coalesce(payload, F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload"))).withColumn("bytes", F.octet_length("payload"))
    # Stored first, so that the join can split the copies of a very common payload.
    responses = cut_lineage(rows.filter(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.max("order").alias("kept")))
    rows = rows.join(responses, "digest", "left")

    def name(of: Column, part: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), of, F.lit(":"), F.col("digest"), F.lit(f":{part}>"))

    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    address = {"WARC-Target-URI": F.col("url"), "WARC-Date": date}
    answer = {"WARC-Record-ID": name(F.col("key"), "response"), **address, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
              "Content-Type": F.lit("application/http;msgtype=response")}
    head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    beside = {**address, "WARC-Concurrent-To": name(F.col("key"), "response")}
    host, file = F.regexp_extract("url", "^[a-z]+://([^/?#]*)", 1), F.regexp_extract("url", "^[a-z]+://[^/?#]*([^#]*)", 1)
    request = F.coalesce(F.concat(F.lit("GET "), F.when(file == "", "/").otherwise(file), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")),
                         F.lit("GET / HTTP/1.1\r\n\r\n"))
    records = F.concat_ws(
        "\r\n\r\n",
        _record("request", {"WARC-Record-ID": name(F.col("key"), "request"), **beside, "Content-Type": F.lit("application/http;msgtype=request")}, request),
        F.when(F.col("order") < F.col("kept"), _record("revisit", {
            **answer, "WARC-Refers-To": name(F.col("kept").cast("string"), "response"),
            "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")}, head))
        .otherwise(_record("response", answer, F.concat(head, F.col("payload")))),
        _record("metadata", {"WARC-Record-ID": name(F.col("key"), "metadata"), **beside, "Content-Type": F.lit("application/warc-fields")},
                F.concat(F.lit("key: "), F.col("key"), F.lit("\r\n"))))
    rows.select(records.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip") \
        .option("maxRecordsPerFile", pages_per_file).text(path)


def parse_records(stream: BinaryIO, with_payload: bool = True) -> Iterator[tuple]:
    """The records of one uncompressed archive as ``RECORD`` tuples. A record that ends too early is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        headers, beside = {}, []
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
            if name.strip().lower() == "warc-concurrent-to":
                beside.append(value.strip())
        size = int(headers["content-length"])
        body = stream.read(size)
        if len(body) < size:
            raise ValueError(f"{headers.get('warc-record-id')} ends after {len(body)} of {size} bytes")
        kind, content = headers.get("warc-type"), headers.get("content-type", "")
        fields = dict(tuple(p.strip() for p in x.partition(":")[::2]) for x in body.decode("utf-8", "replace").splitlines() if x.strip()) \
            if content.startswith("application/warc-fields") else None
        payload = body.partition(b"\r\n\r\n")[2] if content.startswith("application/http") else body
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
        length = None
        if kind != "revisit":  # which leaves its payload to the record it refers to
            digest, length = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        yield (headers.get("warc-record-id"), kind, beside, headers.get("warc-refers-to"), headers.get("warc-target-uri"), headers.get("warc-date"),
               digest, length, fields, payload if with_payload else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under ``path``, gzip-compressed (as a whole or by record) or not.

    ``digest`` and ``payload_bytes`` are those of the payload read; a revisit has its header's
    digest and no length. A task holds one archive in memory, and unpacks it record by record.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for frame in frames:
            for content in frame["content"]:
                stream = io.BytesIO(content)
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream)) if content[:2] == b"\x1f\x8b" else stream
                rows, size = [], 0
                for record in parse_records(stream, with_payload):
                    rows.append(record)
                    size += 500 + len(record[-1] or b"")
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(read, RECORD)


def _capture_roots(records: DataFrame, main: Column) -> DataFrame:
    """(record_id, root): what the records that name others, or are named, belong to; equal roots exactly for one capture.

    Nearly all records name their response or are named by it, so a step or two leads to it. Only names
    that still join different roots, as those of metadata about several records do, need connected components.
    """
    names = cut_lineage(records.select("record_id", main.alias("main"), F.explode("concurrent_to").alias("other")))
    links = names.select(F.when(F.col("main"), F.col("other")).otherwise(F.col("record_id")).alias("record_id"),
                         F.when(F.col("main"), F.col("record_id")).otherwise(F.col("other")).alias("of"))
    links = links.groupBy("record_id").agg(F.min("of").alias("of"))
    further = links.select(F.col("record_id").alias("of"), F.col("of").alias("root"))
    roots = cut_lineage(links.join(further, "of", "left").select("record_id", F.coalesce("root", "of").alias("root")))

    def with_root(frame: DataFrame, column: str, root: str) -> DataFrame:
        found = roots.select(F.col("record_id").alias(column), F.col("root").alias("_root"))
        return frame.join(found, column, "left").withColumn(root, F.coalesce("_root", column)).drop("_root")

    apart = cut_lineage(with_root(with_root(names, "record_id", "src"), "other", "dst").filter("src != dst").select("src", "dst").distinct())
    if apart.isEmpty():
        return roots
    ends = apart.select(F.col("src").alias("id")).unionByName(apart.select(F.col("dst").alias("id"))).distinct()
    joined = cut_lineage(connected_components(records.sparkSession, ends, apart))
    # The roots themselves may have no root yet.
    roots = roots.unionByName(ends.join(roots, F.col("id") == F.col("record_id"), "left_anti").select(F.col("id").alias("record_id"), F.col("id").alias("root")))
    return roots.join(joined.withColumnRenamed("id", "root"), "root", "left").select("record_id", F.coalesce("component_id", "root").alias("root"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` (or revisit) and ``metadata``.

    Records belong together when names in ``WARC-Concurrent-To`` connect them, in either direction and
    over any number of other records. The capture's id is that of its response. Parts that are missing are
    null, and of parts that occur twice the smallest record id counts. No records give no captures.
    """
    main = F.coalesce(F.col("type").isin("response", "revisit", "resource"), F.lit(False))
    roots = _capture_roots(records, main)
    whole = F.struct(*[c for c in records.columns if c != "concurrent_to"])

    def part(wanted: Column) -> Column:
        return F.min_by(F.when(wanted, whole), F.when(wanted, F.col("record_id")))

    return records.join(roots, "record_id", "left").groupBy(F.coalesce("root", "record_id").alias("_root")) \
        .agg(part(F.col("type") == "request").alias("request"), part(main).alias("response"), part(F.col("type") == "metadata").alias("metadata")) \
        .select(F.coalesce("response.record_id", "_root").alias("capture_id"), "request", "response", "metadata")
