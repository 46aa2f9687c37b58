"""A two-level index of sorted lines, for looking up the captures of a URL or a site.

Lines start with a SURT (reversed-host) URL key. They are sorted and written as independently
readable gzip blocks. Each block file has a sparse index with one line per block. A lookup
binary-searches the sparse index and reads only the byte ranges of the blocks that can match. Each
sort task writes one such pair of files, and a manifest lists them in order.
"""

from __future__ import annotations

import gzip
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from tallyhouse.cluster import shuffle_tasks
from tallyhouse.llm.folders import SharedFolder, task_file_name
from tallyhouse.llm.row_streams import batch_by_size, map_rows

BLOCK_BYTES = 128 * 2**10
MANIFEST = "manifest.json"
BLOCKS = ".cdx.gz"
DIRECTORY = ".idx"

DEFAULT_URL = "about:blank"
VISIBLE_ASCII = "".join(map(chr, range(33, 127)))
# Sorts after any character that can appear in a line.
PREFIX_END_SENTINEL = "\x7f"

URL_PATTERN = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?(?P<host>\[[^\]/]*\]|[^:/?#]*)"
    r"(?P<port>[^/?#]*)(?P<path>[^?#]*)\??(?P<query>[^#]*)"
)
DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def to_target_uri(url: str | None) -> str:
    """Percent-encode all but visible ASCII in a URL. Return ``about:blank`` if null or empty."""
    return quote(url, VISIBLE_ASCII) if url else DEFAULT_URL


def to_surt_key(url: str | None) -> str:
    """The key that sorts a site's pages together: ``org,example,blog)/path?a=1&b=2``.

    Case, scheme, user, ``www``, the default port, the fragment and the order of the query
    parameters make no difference. Any text has a key.
    """
    parts = URL_PATTERN.match(to_target_uri(url).lower())
    labels = re.sub(r"^www\d*\.", "", parts["host"]).strip(".").split(".")
    host = ".".join(labels) if labels[-1].isdigit() else ",".join(reversed(labels))
    port = "" if parts["port"] == DEFAULT_PORTS.get(parts["scheme"]) else parts["port"]
    query = "&".join(sorted(filter(None, parts["query"].split("&"))))
    return f"{host}{port}){parts['path'] or '/'}{query and '?'}{query}"


@dataclass(frozen=True)
class CaptureIndex:
    """An index stored in ``folder``. ``parts`` holds each part's first line and base file name."""

    folder: SharedFolder
    parts: list[list[str]]

    @classmethod
    def write(
        cls, lines: DataFrame, folder: SharedFolder, block_bytes: int
    ) -> CaptureIndex:
        """Index a DataFrame with a single ``line`` column of printable ASCII.

        Range partitioning on the full line spreads a very common URL's captures across tasks.
        """
        num_partitions = shuffle_tasks(lines.sparkSession)
        sorted_lines = lines.repartitionByRange(
            num_partitions, "line"
        ).sortWithinPartitions("line")
        written_parts = map_rows(
            sorted_lines,
            partial(_write_part, folder, block_bytes),
            "first_line string, name string",
        )
        parts = sorted(map(list, written_parts.collect()))
        with folder.create(MANIFEST) as manifest:
            manifest.write(json.dumps(parts).encode())
        return cls(folder, parts)

    @classmethod
    def open(cls, folder: SharedFolder) -> CaptureIndex:
        """Open a fully written index from its manifest."""
        with folder.open(MANIFEST) as manifest:
            return cls(folder, json.loads(manifest.read()))

    def find(self, prefixes: DataFrame) -> DataFrame:
        """For each distinct ``prefix``, return every ``line`` that starts with it."""
        num_partitions = shuffle_tasks(prefixes.sparkSession)
        distinct_prefixes = prefixes.select("prefix").distinct()
        sorted_prefixes = distinct_prefixes.repartitionByRange(
            "prefix"
        ).sortWithinPartitions("prefix")
        block_locations = map_rows(
            sorted_prefixes,
            self._locate,
            "prefix string, name string, offset long, size long",
        )
        # Repartition by block, since one prefix may span many blocks. Salt with the partition id
        # so that a hot block, matched by many prefixes, stays split across tasks.
        by_block = block_locations.repartition(
            num_partitions, "name", "offset", spark_partition_id()
        )
        return map_rows(
            by_block.sortWithinPartitions("name", "offset"), self._read, "line string"
        )

    def _locate(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Yield the blocks that may contain matches for each of the sorted prefixes."""

        @lru_cache(maxsize=2)
        def read_block_index(name: str) -> list[list[str]]:
            with self.folder.open(name + DIRECTORY) as file:
                return [
                    entry.split("\t") for entry in file.read().decode().splitlines()
                ]

        for (prefix,) in rows:
            for _, name in _find_entries_for_prefix(self.parts, prefix):
                for _, offset, size in _find_entries_for_prefix(
                    read_block_index(name), prefix
                ):
                    yield prefix, name, int(offset), int(size)

    def _read(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Read each block once, and yield the lines that match its requested prefixes."""
        for name, part_lookups in groupby(rows, itemgetter(1)):
            with self.folder.open(name + BLOCKS) as file:
                for (offset, size), block_lookups in groupby(
                    part_lookups, itemgetter(2, 3)
                ):
                    lines = (
                        gzip.decompress(file.read_at(size, offset))
                        .decode()
                        .splitlines()
                    )
                    for prefix, *_ in block_lookups:
                        start, end = bisect_left(lines, prefix), bisect_left(
                            lines, prefix + PREFIX_END_SENTINEL
                        )
                        yield from zip(lines[start:end])


def _find_entries_for_prefix(entries: list[list[str]], prefix: str) -> list[list[str]]:
    """Binary-search entries, sorted by their first line, for those that may contain the prefix."""
    start, end = (
        bisect_left(entries, bound, key=itemgetter(0))
        for bound in (prefix, prefix + PREFIX_END_SENTINEL)
    )
    return entries[max(start - 1, 0) : end]


def _write_part(
    folder: SharedFolder, block_bytes: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    blocks = batch_by_size((line for (line,) in rows), len, block_bytes)
    if not (first_block := next(blocks, None)):
        return
    name = task_file_name("")
    with folder.create(name + BLOCKS) as block_file, folder.create(
        name + DIRECTORY
    ) as index_file:
        for lines in chain([first_block], blocks):
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in lines).encode(), 6, mtime=0
            )
            index_file.write(
                f"{lines[0]}\t{block_file.tell()}\t{len(compressed)}\n".encode()
            )
            block_file.write(compressed)
    yield first_block[0], name
