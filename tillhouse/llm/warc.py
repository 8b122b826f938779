"""Write pages to WARC archives, read WARC records, and assemble records into captures.

A crawler stores one fetch as several records, in any order and possibly in different files. They
are linked only by their ``WARC-Concurrent-To`` identifiers, so assembling them requires a join.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlsplit
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    md5,
    pmod,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tillhouse.llm.decisions import BROADCAST_BYTES, join_lookup_salted
from tillhouse.llm.storage import commit_manifest, create_unique_file, open_file
from tillhouse.llm.tasks import SLICE_BYTES, map_batches
from tillhouse.llm.warc_records import RECORD_SCHEMA, gzip_record, read_records
from tillhouse.operators.joins import (
    broadcast_if_small,
    join_on,
    join_salted,
    salt_bitmask,
)
from tillhouse.operators.reshape import explode_structs, named_struct
from tillhouse.sources.files import qualify_path
from tillhouse.sources.scratch import materialize

# Record types that contain or reference the fetched content.
CONTENT_RECORD_TYPES = ("response", "revisit", "resource")

_PLACEHOLDER_URL = "about:blank"
_URL_SAFE_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_OVERHEAD_BYTES = 1024


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    file_bytes: int = 256 * 2**20,
    compression_level: int = 3,
) -> DataFrame:
    """Write each page (``page_id``, ``url``, ``html``) as request, response and metadata records.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    (nulls last) is stored and its duplicates become revisit records. Null html is written as an
    empty payload, and a null or empty URL as ``about:blank``. Rows that match on all three columns
    share record ids and are read back as one capture. Returns the manifest of written files, which
    is also saved as ``manifest`` under ``folder``.
    """
    folder = qualify_path(pages.sparkSession, folder)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    digest = sha2(payload, 256)
    captures = pages.select(
        "page_id",
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        digest.alias("digest"),
    ).withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    revisits = materialize(
        _find_revisits(captures.filter(length("payload") >= min_revisit_bytes))
    )
    to_write = captures.join(
        broadcast_if_small(revisits, BROADCAST_BYTES), "capture", "left"
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        for first_row in rows:
            path, file = create_unique_file(folder, ".warc.gz")
            with file:
                for n_pages, page in enumerate(chain([first_row], rows), start=1):
                    for headers, block in _build_capture_records(page, warc_date):
                        file.write(gzip_record(headers, block, compression_level))
                    if file.tell() >= file_bytes:
                        break
                manifest_row = (path, n_pages, file.tell())
            yield [manifest_row]

    files = map_batches(
        to_write, write_files, "path string, n_pages long, n_bytes long"
    )
    return commit_manifest(files, f"{folder}/manifest")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder or glob pattern."""
    files = spark.read.load(pattern, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path")


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives listed in ``path`` as one row per record, streaming each in a single task.

    Sizes and SHA-256 digests are computed from the stored payloads, which are only returned when
    ``payloads`` is true. A corrupt file yields the records before the corruption, followed by one
    record of type ``unreadable``.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            with open_file(path) as file:
                for row in read_records(file, path, payloads):
                    rows.append(row)
                    buffered_bytes += len(row.payload or b"") + _RECORD_OVERHEAD_BYTES
                    if buffered_bytes >= SLICE_BYTES:
                        yield rows
                        rows, buffered_bytes = [], 0
        yield rows

    paths = files.select("path").dropna()
    return map_batches(
        paths.repartition(max(paths.count(), 1)), read_files, RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame, max_related: int = 1000) -> DataFrame:
    """Group the output of ``read_archives`` into one nested row per capture.

    Each row contains ``capture_id``, ``url``, ``date``, ``request``, ``response`` (which may be a
    revisit or resource) and an array of ``related`` records, mostly metadata. For a revisit,
    ``original`` holds the size, digest and related records of the referenced capture.

    Links are followed in both directions for up to two hops, e.g. metadata -> request -> response.
    A record with no linked response becomes its own capture, and a record linked to several is
    assigned to the smallest id. Records are deduplicated by record id. To bound row size, a capture
    with more than ``max_related`` records is split across rows numbered by ``part``. The response
    is always in part 0, and captures that are not split only have part 0.
    """
    records = records.filter(~col("record_type").eqNullSafe("warcinfo"))
    records = materialize(records.dropDuplicates(["record_id"]))
    parents = materialize(_resolve_parent_records(records))
    oversized = materialize(
        parents.groupBy("owner").count().filter(col("count") > max_related)
    )
    part = pmod(xxhash64("record_id"), ceil(col("count") / max_related))
    parents = join_on(parents, oversized, "owner", "left").withColumn("part", part)
    with_parents = records.join(parents, "record_id", "left").fillna({"part": 0})

    is_content = col("record_type").isin(*CONTENT_RECORD_TYPES)
    columns = [name for name in records.columns if name != "concurrent_to"]
    record_struct = struct(*columns)
    sorted_others = array_sort(
        "others", lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1)
    )
    request = get(F.filter("others", lambda record: record.record_type == "request"), 0)
    primary_record = coalesce("response", get("others", 0))
    captures = materialize(
        with_parents.groupBy(coalesce("owner", "record_id").alias("capture_id"), "part")
        .agg(
            first(when(is_content, record_struct), ignorenulls=True).alias("response"),
            collect_list(when(is_content, None).otherwise(record_struct)).alias(
                "others"
            ),
        )
        .withColumn("others", sorted_others)
        .withColumn("request", request)
        .select(
            "capture_id",
            "part",
            primary_record["url"].alias("url"),
            primary_record["date"].try_cast("timestamp").alias("date"),
            "request",
            "response",
            F.filter(
                "others",
                lambda record: ~record.record_id.eqNullSafe(col("request.record_id")),
            ).alias("related"),
        )
    )
    return _resolve_revisits(captures)


def _find_revisits(captures: DataFrame) -> DataFrame:
    capture_keys = materialize(captures.drop("payload"))
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "capture", "url")
    originals = (
        capture_keys.groupBy("digest")
        .agg(
            F.min(sort_key).alias("first"),
            count("*").alias("n"),
            salt_bitmask("capture"),
        )
        .filter("n > 1")
    )
    return (
        join_salted(
            capture_keys.select("digest", "capture"), originals, ["digest"], "capture"
        )
        .filter("capture != first.capture")
        .selectExpr("capture", "first.capture AS original", "first.url AS original_url")
        .distinct()
    )


def _build_capture_records(page: dict, warc_date: str) -> Iterator[tuple[dict, bytes]]:
    url = _encode_uri(page["url"])
    content_id = _make_record_id(page["capture"], "content")
    http_type_prefix = "application/http; msgtype="

    def build_headers(
        record_type: str, role: str, content_type: str, extra_headers: dict
    ) -> dict:
        return {
            "WARC-Type": record_type,
            "WARC-Record-ID": _make_record_id(page["capture"], role),
            "WARC-Date": warc_date,
            "WARC-Target-URI": url,
            **extra_headers,
            "Content-Type": content_type,
        }

    link_header = {"WARC-Concurrent-To": content_id}
    yield build_headers(
        "request", "request", f"{http_type_prefix}request", link_header
    ), _build_http_request(url)

    content_headers = {"WARC-Payload-Digest": f"sha256:{page['digest']}"}
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(page['payload'])}\r\n\r\n"
    ).encode()
    if page["original"]:
        content_headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        content_headers["WARC-Refers-To"] = _make_record_id(page["original"], "content")
        content_headers["WARC-Refers-To-Target-URI"] = _encode_uri(page["original_url"])
        content_headers["WARC-Refers-To-Date"] = warc_date
        yield build_headers(
            "revisit", "content", f"{http_type_prefix}response", content_headers
        ), http_head
    else:
        yield build_headers(
            "response", "content", f"{http_type_prefix}response", content_headers
        ), http_head + page["payload"]

    fields = (
        "" if page["page_id"] is None else f"page-id: {quote(str(page['page_id']))}\r\n"
    )
    yield build_headers(
        "metadata", "metadata", "application/warc-fields", link_header
    ), fields.encode()


def _build_http_request(url: str) -> bytes:
    try:
        parts = urlsplit(url)
    except ValueError:
        parts = urlsplit("")
    target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"GET {target} HTTP/1.1\r\nHost: {parts.netloc.rpartition('@')[2]}\r\n\r\n".encode()


def _encode_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, _URL_SAFE_CHARACTERS)


def _make_record_id(capture_key: str, role: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{capture_key}/{role}').urn}>"


def _resolve_parent_records(records: DataFrame) -> DataFrame:
    """Map each non-content record to its parent (``owner``), a content record within two hops."""
    is_content = col("record_type").isin(*CONTENT_RECORD_TYPES)
    content_ids = records.filter(is_content).select("record_id")
    source = col("record_id")
    target = col("target")
    links = materialize(
        records.select("record_id", explode("concurrent_to").alias("target"))
        .select(
            explode_structs(
                [
                    named_struct(record_id=source, peer=target),
                    named_struct(record_id=target, peer=source),
                ]
            )
        )
        .transform(join_on, content_ids, "record_id", "anti")
    )
    direct = materialize(
        join_on(links, content_ids.toDF("peer"), "peer", "semi")
        .groupBy("record_id")
        .agg(F.min("peer").alias("owner"))
    )
    indirect = (
        join_on(
            join_on(links, direct, "record_id", "anti"),
            direct.toDF("peer", "owner"),
            "peer",
        )
        .groupBy("record_id")
        .agg(F.min("owner").alias("owner"))
    )
    return direct.unionByName(indirect)


def _resolve_revisits(captures: DataFrame) -> DataFrame:
    summary = struct(
        "capture_id",
        "url",
        "response.payload_bytes",
        "response.payload_digest",
        "related",
    )
    originals = captures.select(
        col("capture_id").alias("refers_to"), summary.alias("original")
    )
    keyed = captures.withColumn("refers_to", col("response.refers_to"))
    revisits = keyed.filter(isnotnull("refers_to"))
    non_revisits = keyed.filter(isnull("refers_to"))
    revisits = join_lookup_salted(revisits, originals, ["refers_to"], "capture_id")
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop(
        "refers_to"
    )
