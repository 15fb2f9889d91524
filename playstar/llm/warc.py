"""Web archives: writing captures as WARC files and reading them back as one ordered history.

Captures with equal payloads are stored once: the one with the smallest id is a
``response`` record, the others are ``revisit`` records that refer to it.  Payloads
under ``MIN_REVISIT_BYTES`` are always stored.

Each task that reads archive files sorts their index entries by URL key, time and id into
a run.  The runs are dealt to tasks by ranges of this order; each task merges its share of
every run with a loser tree, so the tasks' results in order are the whole history in
order.  A URL with very many captures is spread over several ranges, and the number of
ranges grows with the number of archives, so a range fits in memory at any size.

Files are written and read by Spark's own sources, wherever the folder lies.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REVISIT_BYTES = 100
#: Captures in one archive file; a task that reads a file holds it in memory.
FILE_RECORDS = 5_000
#: Index entries that a merging task holds, as Arrow columns.
RANGE_RECORDS = 250_000
#: Entries of one run that the merge unpacks at a time, and entries in one batch of its result.
READ_RECORDS, BATCH_RECORDS = 1_000, 10_000
_END = "\r\n"
_URN = "urn:capture:"
INDEX = (
    "url_key string, captured_at string, page_id bigint, url string, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint, archive string, position bigint"
)


def url_key(url: Column) -> Column:
    """The URL with its host's labels reversed (``com,example)/path``), so that a site's captures are neighbours."""
    host = F.translate(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def write_archives(pages: DataFrame, path: str, captured_at: Column) -> None:
    """Writes a WARC record per row of ``pages`` (page_id, url, html) to gzip files in ``path``.

    ``captured_at`` is the fetch time as UTC text (``2024-01-31T00:00:00Z``); where it is NULL the
    record has an empty date and precedes the URL's others.  NULL html is an empty payload.  Rows that repeat an id and a payload are stored alike.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("bigint").alias("id"), "url", captured_at.alias("at"), payload.alias("payload"),
        F.octet_length(payload).alias("n"), F.sha2(payload.cast("binary"), 256).alias("digest"),
    )
    first = rows.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    rows = rows.join(first.where("copies > 1").drop("copies"), "digest", "left")
    stored = F.col("first").isNull() | F.col("id").eqNullSafe(F.col("first"))
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    http = F.concat_ws(_END, F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), "n"), F.lit(_END))
    header = F.concat_ws(
        _END,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(stored, "response").otherwise("revisit")),
        F.concat(F.lit(f"WARC-Record-ID: <{_URN}"), text(F.col("id")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), text(F.col("at"))),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"),
        F.when(~stored, F.concat(F.lit(f"WARC-Refers-To: <{_URN}"), "first", F.lit(">"))),
        F.when(~stored, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(stored, F.col("n")).otherwise(0)),
        F.lit(_END),
    )
    record = F.concat(header, http, F.when(stored, F.col("payload")).otherwise(""))
    # a record ends with two line ends, which the text writer puts after each row
    writer = rows.select(record.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split(_END)[1:])}


def records(content: bytes) -> Iterator[tuple[int, dict[str, str], dict[str, str], bytes]]:
    """(position, WARC fields, HTTP fields, payload) of each record of an unpacked archive file."""
    at, gap = 0, (_END * 2).encode()
    while at < len(content):
        head = content.index(gap, at)
        fields = _fields(content[at:head])
        end = head + 4 + int(fields["content-length"])
        http, _, payload = content[head + 4 : end].partition(gap)
        if content[end : end + 4] != gap:
            raise ValueError(f"the record at {at} does not end where its length says")
        yield at, fields, _fields(http), payload
        at = end + 4


def _number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(_URN)
    return int(digits) if digits else None


def _index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(archive, content) to its index entries."""
    names = ["captured_at", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "position"]
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for batch in batches:
        for archive, content in zip(batch.column(0), batch.column(1)):
            rows = []
            for at, warc, http, payload in records(gzip.decompress(content.as_py())):
                digest = warc["warc-payload-digest"].removeprefix("sha256:")
                if warc["warc-type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"{archive.as_py()}: the payload of the record at {at} is damaged")
                rows.append(
                    (warc["warc-date"], _number(warc["warc-record-id"]), warc.get("warc-target-uri"), int(http["content-length"]),
                     digest, warc["warc-type"], _number(warc.get("warc-refers-to")), archive.as_py(), at)
                )
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, the overall winner comes out.

    After a run's head is taken only the matches on its way to the root are played again.
    Runs are iterated, so only their heads are held; no entry may be None.
    """

    def __init__(self, runs: Iterable[Iterable]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        k = len(self.runs)
        self.losers = [0] * max(1, k)
        winners = [0] * k + list(range(k))
        for node in range(k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (b, a) if self._before(b, a) else (a, b)
        self.winner = winners[1] if k > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller head; a run at its end comes last."""
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return self.heads[a] < self.heads[b]

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._before(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def _run_starts(keys: list[pa.Array]) -> list[int]:
    """Where a row is smaller than the row before it by ``keys``, and 0: each run ends where the next one starts."""
    smaller, equal = False, True
    for key in keys:
        before, after = key[:-1], key[1:]
        smaller = pc.or_(smaller, pc.and_(equal, pc.less(after, before)))
        equal = pc.and_(equal, pc.equal(after, before))
    return [0, *(np.flatnonzero(smaller.to_numpy(zero_copy_only=False)) + 1).tolist()]


def _entries(keys: list[pa.Array], start: int, end: int) -> Iterator[tuple]:
    """(keys, row number) of the rows from ``start`` to ``end``."""
    for at in range(start, end, READ_RECORDS):
        to = min(at + READ_RECORDS, end)
        yield from zip(*(key[at:to].to_pylist() for key in keys), range(at, to))


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One range of all runs to its entries in order; an entry without an id precedes others of its URL and time."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    rows = pa.concat_batches(batches)
    del batches
    keys = [rows.column("url_key"), rows.column("captured_at"), pc.fill_null(rows.column("page_id"), -(2**63))]
    starts = _run_starts(keys)
    merged = iter(LoserTree(_entries(keys, a, b) for a, b in zip(starts, [*starts[1:], rows.num_rows])))
    while numbers := [entry[-1] for entry in islice(merged, BATCH_RECORDS)]:
        yield rows.take(pa.array(numbers))


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The index entries of all archives in ``path``, ordered by URL key, capture time and id over all partitions."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    entries = files.select("path", "content").mapInArrow(_index_batches, INDEX.removeprefix("url_key string, "))
    order = ["url_key", "captured_at", "page_id"]
    runs = entries.select(url_key(F.col("url")).alias("url_key"), "*").sortWithinPartitions(*order)
    ranges = -(-files.select("path").count() * FILE_RECORDS // RANGE_RECORDS)
    # Spark's own number of partitions, which it may lower for few rows, does until a range would be too large
    number = [ranges] if ranges > int(spark.conf.get("spark.sql.shuffle.partitions")) else []
    return runs.repartitionByRange(*number, *order, "archive", "position").mapInArrow(_merge_batches, INDEX)
