"""Web archives: writing pages as WARC files, reading them, and the history of captures.

A page whose payload an earlier one already holds is written as a revisit
record, which names that page instead of repeating it.  The archives are plain
text output of Spark: the blank line that ends a record is the line separator.

Captures read from archives are sorted where they were read.  An exchange deals
these sorted runs to ranges of URL keys, and in each range a loser tree merges
them into one history, ordered by URL key and time over all ranges.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.session import work_dir

#: Smaller payloads are always written in full.
MIN_SHARED_BYTES = 100
#: A record ends with this, and an archived payload may hold it as well.
RECORD_END = b"\r\n\r\n"
RANGE_ROWS = 1 << 18
CAPTURE_KEY = ["url_key", "captured_at", "page_id"]
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = (
    "url string, url_key string, captured_at string, page_id bigint, record_type string, "
    "payload_digest string, payload_bytes bigint, refers_to bigint, archive string, place bigint"
)


def record_id(page_id: Column) -> Column:
    """A UUID whose last 16 digits are the page's id; a page without id gets a UUID of ones."""
    digits = F.lpad(F.hex(page_id), 16, "0")
    return F.coalesce(
        F.concat(F.lit("<urn:uuid:00000000-0000-0000-"), F.substring(digits, 1, 4), F.lit("-"), F.substring(digits, 5, 12), F.lit(">")),
        F.lit("<urn:uuid:ffffffff-ffff-ffff-ffff-ffffffffffff>"),
    )


def page_of(record: str | None) -> int | None:
    """The page id that ``record_id`` wrote; None for a record of another kind."""
    if not record or not record.startswith("<urn:uuid:00000000-0000-0000-"):
        return None
    number = uuid.UUID(record[1:-1]).int
    return number - (1 << 64) if number >> 63 else number


def one_line(text: Column) -> Column:
    """A value that can stand in a header."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\r\n]", " ")


def write_archives(pages: DataFrame, folder: str, captured_at: str, min_shared_bytes: int = MIN_SHARED_BYTES) -> None:
    """Write every page (page_id, url, html) as a record of a gzip-compressed WARC file in a new folder.

    Of equal payloads of at least ``min_shared_bytes``, the page with the smallest id is written as a
    response and the others as revisits to it.  Rows that repeat that smallest id are responses too, and
    pages without id are revisits if any equal one has an id.  A null html is an empty payload, a null URL
    an empty one.  ``captured_at`` is the time of the crawl, such as 2024-01-31T00:00:00Z.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("size"))
    first = (
        hashed.filter(F.col("size") >= min_shared_bytes)
        .groupBy("digest")
        .agg(F.count("*").alias("copies"), F.min("page_id").alias("first_id"))
        .filter("copies > 1 AND first_id IS NOT NULL")
        .select("digest", "first_id")
    )
    rows = hashed.join(first, "digest", "left")
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    block = F.when(revisits, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    reference = F.when(
        revisits,
        F.concat(F.lit(f"WARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "), record_id(F.col("first_id")), F.lit("\r\n")),
    ).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(revisits, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "),
        record_id(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {captured_at}\r\nWARC-Target-URI: "),
        one_line(F.col("url")),
        F.lit("\r\n"),
        reference,
        F.lit("WARC-Payload-Digest: sha256:"),
        "digest",
        F.lit("\r\nPayload-Length: "),
        "size",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
        block,
    )
    rows.select(record).write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(folder)


def split_records(pieces: Iterator[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers, block) of each record in a file that was cut at every blank line."""
    held, needed, offset = bytearray(), 0, 0
    for piece in pieces:
        held += piece
        held += RECORD_END
        while len(held) > needed:
            start = len(held) - len(held.lstrip(b"\r\n"))
            head_end = held.find(RECORD_END, start)
            if head_end < 0:
                break
            lines = held[start:head_end].decode("utf-8", "replace").split("\r\n")
            fields = (line.partition(":") for line in lines[1:])
            headers = {name.strip().lower(): value.strip() for name, _, value in fields}
            if not lines[0].startswith("WARC/") or not headers.get("content-length", "").isdigit():
                raise ValueError(f"no WARC record at byte {offset + start}: {lines[0][:80]!r}")
            begin = head_end + len(RECORD_END)
            end = begin + int(headers["content-length"])
            needed = end + len(RECORD_END) - 1
            if len(held) > needed:
                yield offset + start, headers, bytes(held[begin:end])
                del held[:end]
                offset, needed = offset + end, 0
    if held.strip(b"\r\n"):
        raise ValueError(f"the archive ends within the record at byte {offset}")


def _capture(headers: dict[str, str], block: bytes) -> dict | None:
    """What the history keeps of a record; None for records that are no captures."""
    if headers.get("warc-type") not in ("response", "revisit", "resource"):
        return None
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(RECORD_END)[2]
    digest, size = hashlib.sha256(payload).hexdigest(), len(payload)
    if headers["warc-type"] == "revisit":
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:")
        size = int(headers["payload-length"]) if "payload-length" in headers else None
    return {
        "url": headers.get("warc-target-uri", ""),
        "captured_at": headers.get("warc-date", ""),
        "page_id": page_of(headers.get("warc-record-id")),
        "record_type": headers["warc-type"],
        "payload_digest": digest,
        "payload_bytes": size,
        "refers_to": page_of(headers.get("warc-refers-to")),
    }


def url_key(url: str) -> str:
    """The URL in sort order: host from its last part on, then the path; no scheme, port or www."""
    host, slash, path = url.partition("://")[2].partition("/") if "://" in url else url.partition("/")
    parts = host.lower().rpartition("@")[2].partition(":")[0].split(".")
    return ",".join(reversed(parts[parts[0] == "www" and len(parts) > 2 :])) + ")" + slash + path


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the captures of whole archives, whose pieces arrive in order."""
    schema = pa.schema(
        [(name, pa.int64() if kind == "bigint" else pa.string()) for name, kind in (f.split() for f in CAPTURES.split(", "))]
    )

    def files() -> Iterator[tuple[str, Iterator[bytes]]]:
        pieces = (
            (name, piece)
            for batch in batches
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
        )
        following = next(pieces, None)
        while following:
            current = following[0]

            def of_file() -> Iterator[bytes]:
                nonlocal following
                while following and following[0] == current:
                    yield following[1].as_py()
                    following = next(pieces, None)

            yield current, of_file()

    found = []
    for archive, pieces in files():
        for place, headers, block in split_records(pieces):
            capture = _capture(headers, block)
            if capture:
                found.append(capture | {"url_key": url_key(capture["url"]), "archive": archive, "place": place})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
    yield pa.RecordBatch.from_pylist(found, schema)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Captures in the gzip-compressed WARC files of a folder: responses, resources and revisits.

    Each file is read by one task, record by record, and digests are taken from the payloads that were
    read.  ``place`` is a record's first byte in the uncompressed ``archive``.  A file that is cut short
    or holds something else fails the job.
    """
    pieces = spark.read.option("lineSep", RECORD_END.decode()).text(folder)
    return pieces.select(F.col("_metadata.file_path"), F.col("value").cast("binary")).mapInArrow(_read, CAPTURES)


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """(run, place) of all items of sorted lists in ascending order; equal items by run.

    Each inner node of the loser tree holds the run that lost there, so that the next item takes
    one comparison a level.
    """
    n = len(runs)
    heads = [(not run, run[0] if run else None, i) for i, run in enumerate(runs)]
    places, losers, winners = [0] * n, [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(heads[a], heads[b]) else (b, a)
    best = winners[1] if n > 1 else 0
    while n and not heads[best][0]:
        yield best, places[best]
        places[best] += 1
        ended = places[best] == len(runs[best])
        heads[best] = (ended, None if ended else runs[best][places[best]], best)
        node = (best + n) // 2
        while node:
            if before(heads[losers[node]], heads[best]):
                losers[node], best = best, losers[node]
            node //= 2


def before(a: tuple, b: tuple) -> bool:
    """Whether a run's head goes first; runs that ended go last."""
    if a[0] or b[0]:
        return b[0] and not a[0]
    return a[1:] < b[1:]


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: one range of keys, merged from the sorted runs that reach it."""
    parts = [batch for batch in batches if batch.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    rows_of: dict[int, list[int]] = {}
    for row, run in enumerate(table.column("run").to_pylist()):
        rows_of.setdefault(run, []).append(row)
    columns = [table.column(name).to_pylist() for name in CAPTURE_KEY]
    runs = list(rows_of.values())
    keys = [[tuple((c[row] is not None, c[row]) for c in columns) for row in run] for run in runs]
    order = [runs[run][place] for run, place in merge_runs(keys)]
    yield from table.drop_columns(["run"]).take(order).combine_chunks().to_batches(max_chunksize=10_000)


def capture_history(captures: DataFrame, range_rows: int = RANGE_ROWS) -> DataFrame:
    """All captures ordered by URL key, time and page id, over all partitions.

    Ranges are cut within a URL's captures where it has many, so a task holds about ``range_rows`` rows
    of the index and no payloads.  Nulls come first, repeated rows stay, and extra columns pass through.
    """
    n_ranges = max(1, -(-captures.count() // range_rows))
    keys = [F.col(name).asc_nulls_first() for name in CAPTURE_KEY]
    runs = captures.sortWithinPartitions(*keys).withColumn("run", F.spark_partition_id())
    return runs.repartitionByRange(n_ranges, *keys).mapInArrow(_merge, captures.schema)


def web_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it stands in the archives it was written to: size, digest, and what it refers to."""
    folder = work_dir(spark, "archives")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_archives(pages, f"{folder}/warc", "2024-01-01T00:00:00Z")
    read_captures(spark, f"{folder}/warc").write.parquet(f"{folder}/captures")
    history = capture_history(spark.read.parquet(f"{folder}/captures"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
