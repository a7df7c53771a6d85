"""Write pages as WARC and convert whole-file gzip archives to a seekable format.

Spark's writer, like many crawlers, compresses a file as a single gzip stream, so reading a record
requires decompressing everything before it. Normalisation decompresses the file once, rewrites each
record as a separate gzip member, and stores the member offsets in a sidecar index. The reader uses
the index for random access, so any number of tasks can read one archive in parallel.

Tasks stream archives through Arrow file systems and hold one record in memory at a time.
"""

import gzip
import hashlib
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from epiledger.filesystem import StoredPath
from epiledger.llm import warc_format
from epiledger.llm.documents import deduplicate_by_key
from epiledger.operators.skew import lookup_join
from epiledger.sinks.folders import UnsafeOutputError
from epiledger.workspace import materialize

INDEX_SUFFIX = ".index.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAYLOAD_BATCH_BYTES = 8 * 1024**2
_INDEX_SCHEMA = (
    "offset bigint, length bigint, record_id string, record_type string, url string"
)
_SUMMARY_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "stated_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 100
) -> None:
    """Write one WARC record per page to a new folder of whole-file gzip archives.

    The payload is the UTF-8 encoded `html`. Payloads of at least `min_revisit_bytes` are
    deduplicated: the lowest `page_id` gets a response record, and its duplicates get revisit
    records that refer to it.

    A null `html` becomes an empty payload, and long values are never truncated. A null `url`
    becomes `about:blank`, and line breaks in URLs are percent-encoded. Null and duplicate IDs are
    handled by `deduplicate_by_key`. Other columns are ignored, and empty input produces no records.
    """
    html = F.coalesce("html", F.lit(""))
    pages = deduplicate_by_key(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id",
        "url",
        html.alias("html"),
        F.octet_length(html).alias("size"),
        F.sha2(html, 256).alias("digest"),
    )
    duplicates = (
        pages.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    records = lookup_join(pages, duplicates, ["digest"], "left").select(
        _build_record(captured_at)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(folder, compression="gzip", lineSep=warc_format.RECORD_END.decode())


def page_id_of(record_id: Column | str) -> Column:
    """Extract the `page_id` from a record ID written by `write_pages`; null for other IDs."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 3
) -> DataFrame:
    """Rewrite gzipped WARC files to a new folder as indexed archives with one member per record.

    `source` is a file, folder or glob, and each file may contain one or more gzip streams. Headers
    and blocks are preserved byte for byte. Output names and contents depend only on the source, so
    task retries are idempotent. Returns one row per `source` with its output `archive` and number
    of `records`. For a corrupt file, records before the error are kept and `damage` describes it.
    """
    target = StoredPath(spark, folder)
    if target.names():
        raise UnsafeOutputError(f"{folder} is not empty")
    folder = str(target)

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            summaries = [
                _normalise_archive(path, folder, level)
                for path in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(summaries, _SUMMARY_SCHEMA)

    files = spark.read.format("binaryFile").load(source).select("path")
    summaries = materialize(
        files.mapInArrow(normalise_partition, from_arrow_schema(_SUMMARY_SCHEMA))
    )
    (target / "_SUCCESS").touch()
    return summaries


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's `archive`, `offset`, `length` and metadata from a normalised folder."""
    reader = spark.read.schema(_INDEX_SCHEMA).options(
        pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )
    name = F.replace("_metadata.file_name", F.lit(INDEX_SUFFIX))
    archive = F.concat(F.lit(f"{StoredPath(spark, folder)}/"), name)
    return reader.json(folder).select(archive.alias("archive"), "*")


def read_records(index: DataFrame) -> DataFrame:
    """Read and decompress only the records referenced by the given `read_index` rows.

    `payload` is the HTTP body, or the entire block for a non-HTTP record. It is empty for revisit
    records; `stated_digest` and `stated_bytes` are the header values describing the full payload.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, batch_bytes = [], 0
        for record in _fetch_records(
            entry for batch in batches for entry in batch.to_pylist()
        ):
            records.append(record)
            batch_bytes += len(record["payload"]) + 1024
            if batch_bytes >= _PAYLOAD_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)
                records, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, _RECORDS_SCHEMA)

    # The index is far smaller than the data it references, so size partitions by archive bytes.
    byte_ranges = index.select("archive", "offset", "length")
    offset_bucket = F.floor(F.col("offset") / _PAYLOAD_BATCH_BYTES)
    num_partitions = max(
        1, byte_ranges.select("archive", offset_bucket).distinct().count()
    )
    sorted_ranges = byte_ranges.repartitionByRange(num_partitions, "archive", "offset")
    sorted_ranges = sorted_ranges.sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))


def _build_record(captured_at: datetime) -> Column:
    """Build a page's WARC record, excluding the two trailing line breaks."""

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))

    def format_record_id(id_col: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(id_col), F.lit(">"))

    is_revisit = F.col("original") < F.col("page_id")
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.col("size"),
        },
    )
    body = F.when(is_revisit, "").otherwise(F.col("html"))
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_header = format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": format_record_id("page_id"),
            "WARC-Date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Refers-To": F.when(is_revisit, format_record_id("original")),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header) + F.octet_length(body),
        },
    )
    return F.concat(warc_header, http_header, body)


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = re.sub(r"[^A-Za-z0-9-]", "-", source.rpartition("/")[2].partition(".")[0])
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    record_count, offset, error = 0, 0, None
    with (
        warc_format.open_file(source) as file,
        gzip.open(file) as decompressed,
        # The index is committed last, so it never references a missing archive.
        warc_format.new_file(folder, name + INDEX_SUFFIX) as index,
        warc_format.new_file(folder, name) as archive,
    ):
        try:
            for fields, member in warc_format.gzip_members(decompressed, level):
                entry = {"offset": offset, "length": len(member)} | _identifying_fields(
                    fields
                )
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                record_count, offset = record_count + 1, offset + len(member)
        except (
            warc_format.CorruptArchiveError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
        ) as exc:
            error = str(exc)
    return {
        "source": source,
        "archive": f"{folder}/{name}",
        "records": record_count,
        "damage": error,
    }


def _fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
    for path, archive_entries in groupby(entries, key=lambda entry: entry["archive"]):
        with warc_format.open_file(path) as archive:
            for entry in archive_entries:
                archive.seek(entry["offset"])
                member = archive.read(entry["length"])
                yield _parse_record(
                    io.BytesIO(zlib.decompress(member, warc_format.GZIP_FRAMING))
                )


def _parse_record(record: io.BytesIO) -> dict:
    _, fields = warc_format.read_header(record)
    payload = record.read(int(fields["content-length"]))
    http_length = ""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
        http_length = warc_format.parse_header_fields(http_header).get(
            "content-length", ""
        )
    return _identifying_fields(fields) | {
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "stated_bytes": (
            int(http_length) if re.fullmatch("[0-9]{1,18}", http_length) else None
        ),
        "payload": payload,
    }


def _identifying_fields(fields: dict[str, str]) -> dict:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }
