"""Store pages as WARC files, deduplicating large payloads, and fetch them through a capture index.

Each index line holds a capture's SURT key, its timestamp, and JSON with its record's byte range.
A revisit's line also has the byte range of the original response. Fetching reads only those ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    make_valid_utf8,
    sha1,
    split,
    struct,
    to_json,
)

from tallyhouse.cluster import materialize, shuffle_tasks
from tallyhouse.llm import warc_records
from tallyhouse.llm.capture_index import (
    BLOCK_BYTES,
    CaptureIndex,
    to_target_uri,
    to_surt_key,
)
from tallyhouse.llm.folders import SharedFolder, task_file_name
from tallyhouse.llm.row_streams import map_rows
from tallyhouse.llm.warc_records import PAGE_ID, REFERS_TO_PAGE_ID, Page, Record
from tallyhouse.operators.skew import lookup_join

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 2**30

RECORD_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
CAPTURE_SCHEMA = f"key string, page_id long, digest string, is_original boolean, record {RECORD_LOCATION_TYPE}"
FETCHED_PAGE_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


@dataclass(frozen=True)
class WebArchive:
    """WARC ``files`` and their ``index``, stored in an archive's ``warc`` and ``index`` subfolders.

    The index is the source of truth for the archive's contents: a failed or duplicate task
    attempt may leave an orphaned file that no index line references.
    """

    files: SharedFolder
    index: CaptureIndex

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        location: str,
        captured_at: datetime,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        file_bytes: int = FILE_BYTES,
        block_bytes: int = BLOCK_BYTES,
    ) -> WebArchive:
        """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

        The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least
        ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become response
        records, and the others become revisit records that reference one of them. A row with a
        null ID is always a response, and duplicate rows each get their own record. A null or
        empty URL becomes ``about:blank``. Other columns are ignored, and empty input produces an
        empty archive.
        """
        spark = pages.sparkSession
        captured_at_utc = captured_at.astimezone(timezone.utc)
        files, index_folder = (
            SharedFolder.new(spark, f"{location}/{subfolder}")
            for subfolder in ("warc", "index")
        )
        write_files = partial(
            _write_files, files, f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}", file_bytes
        )
        captures = map_rows(
            _with_originals(pages, min_revisit_bytes), write_files, CAPTURE_SCHEMA
        )
        index_lines = _build_index_lines(
            materialize(captures, "captures"), f"{captured_at_utc:%Y%m%d%H%M%S}"
        )
        return cls(files, CaptureIndex.write(index_lines, index_folder, block_bytes))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> WebArchive:
        """Open an existing archive."""
        files, index_folder = (
            SharedFolder.at(spark, f"{location}/{subfolder}")
            for subfolder in ("warc", "index")
        )
        return cls(files, CaptureIndex.open(index_folder))

    def fetch(self, urls: DataFrame) -> DataFrame:
        """Return one row per capture whose SURT key matches that of a ``url`` in ``urls``.

        Each row has ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page ID
        for a revisit), and the full ``payload``, which is validated against its digest. URLs
        missing from the index produce no rows.
        """
        return self._fetch(
            urls.select(_build_prefix_column("url", lambda url: f"{to_surt_key(url)} "))
        )

    def fetch_hosts(self, hosts: DataFrame) -> DataFrame:
        """Return all captures for each ``host``, with the same schema as ``fetch``."""
        prefix = _build_prefix_column(
            "host", lambda host: to_surt_key(host).split(")")[0] + ")"
        )
        return self._fetch(hosts.select(prefix))

    def _fetch(self, prefixes: DataFrame) -> DataFrame:
        metadata = from_json(
            split("line", " ", 3)[2],
            f"record {RECORD_LOCATION_TYPE}, original {RECORD_LOCATION_TYPE}",
        )
        matches = self.index.find(prefixes).select(metadata.alias("it"))
        locations = matches.select(
            coalesce("it.original", "it.record").alias("response"), "it.record"
        )
        # Sort by file and offset so that consecutive revisits reuse the cached response.
        sort_columns = [
            "response.file",
            "response.offset",
            "record.file",
            "record.offset",
        ]
        sorted_locations = (
            materialize(locations, "places")
            .repartitionByRange(shuffle_tasks(prefixes.sparkSession), *sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        return map_rows(
            sorted_locations, partial(_read_records, self.files), FETCHED_PAGE_SCHEMA
        )


def _build_prefix_column(
    column_name: str, to_prefix: Callable[[str | None], str]
) -> Column:
    @arrow_udf("string")
    def build_prefixes(values: pa.Array) -> pa.Array:
        return pa.array(map(to_prefix, values.to_pylist()), pa.string())

    return build_prefixes(make_valid_utf8(column_name)).alias("prefix")


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload digest and, if the payload has revisits, the original's ID and URL."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("last"),
            F.min("page_id").alias("first_id"),
        )
        .where("first_id < last.page_id")
        .selectExpr("digest", "last.page_id AS original_id", "last.url AS original_url")
    )
    joined = lookup_join(hashed_pages, materialize(originals, "originals"), ["digest"])
    return joined.select(*hashed_pages.columns, "original_id", "original_url")


def _write_files(
    files: SharedFolder, date: str, file_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    """Write pages to WARC files and yield one ``CAPTURE_SCHEMA`` row per page.

    ``is_original`` is false for a revisit and null for a response not involved in deduplication.
    """
    for first_page in pages:
        file_name = task_file_name(".warc.gz")
        with files.create(file_name) as file:
            file.write(warc_records.build_warcinfo_record(file_name, date).pack())
            for page_id, url, payload, digest, original_id, original_url in chain(
                [first_page], pages
            ):
                page = Page(page_id, to_target_uri(url), date)
                is_original = (
                    None if None in (page_id, original_id) else page_id == original_id
                )
                if is_original is False:
                    original = Page(original_id, to_target_uri(original_url), date)
                    record = warc_records.build_revisit_record(
                        page, digest, len(payload), original
                    )
                else:
                    record = warc_records.build_response_record(page, digest, payload)
                record_location = file_name, file.tell(), file.write(record.pack())
                yield to_surt_key(url), page_id, digest, is_original, record_location
                if file.tell() >= file_bytes:
                    break


def _build_index_lines(captures: DataFrame, timestamp: str) -> DataFrame:
    originals = (
        captures.where("is_original").groupBy("digest").agg(F.min("record").alias("it"))
    )
    original_locations = materialize(
        originals.select("digest", "it.*"), "original-places"
    )
    revisits = lookup_join(
        captures.where("NOT is_original"), original_locations, ["digest"]
    ).select(*captures.columns, struct("file", "offset", "length").alias("original"))
    responses = captures.where("is_original IS NOT FALSE")
    metadata_json = to_json(struct("page_id", "digest", "record", "original"))
    line = concat_ws(" ", "key", lit(timestamp), metadata_json).alias("line")
    return responses.unionByName(revisits, allowMissingColumns=True).select(line)


def _read_records(files: SharedFolder, places: Iterator[tuple]) -> Iterator[tuple]:
    open_cached = lru_cache(maxsize=8)(files.open)

    @lru_cache(maxsize=2)
    def read_record(file: str, offset: int, length: int) -> Record:
        return Record.unpack(open_cached(file).read_at(length, offset))

    for response_location, record_location in places:
        response = read_record(**response_location)
        record = read_record(**record_location)
        if (
            record.fields["WARC-Payload-Digest"]
            != response.fields["WARC-Payload-Digest"]
        ):
            raise ValueError(
                f"The index gives {record.fields['WARC-Record-ID']} a wrong original"
            )
        uri = record.fields["WARC-Target-URI"]
        record_type = record.fields["WARC-Type"]
        page_id = record.number(PAGE_ID)
        refers_to = record.number(REFERS_TO_PAGE_ID)
        yield page_id, uri, record_type, refers_to, response.payload()
