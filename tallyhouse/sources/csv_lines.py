"""Line-level CSV scanning: headers, line numbers and field splitting.

Files are UTF-8 text with LF or CRLF line endings. Line 1 is the header and each later non-empty
line is a record. Fields may be double-quoted, with inner quotes doubled; a backslash and a lone
CR are treated as literal text.

``spark.read.csv`` maps columns by position, uses one header for a whole directory, and exposes
neither empty lines nor line numbers. Source files differ in column order, and a rejected record
must be traceable to its line, so files are scanned by line and each line is then parsed as CSV.
The text is read once, in parallel splits, and materialized. Headers and line numbers come from a
small metadata table with one row per split, which avoids shuffling or sorting the lines.

In multiline mode, a line with an odd number of quotes is a quote toggle: it opens or closes a
quoted field. Each successive pair of toggles in a file delimits one multiline record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    format_string,
    from_csv,
    get,
    isnull,
    lag,
    left,
    length,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.cluster import checkpoint, get_hadoop_path, materialize
from tallyhouse.operators.skew import is_broadcastable_expr, salted_join
from tallyhouse.sources.archive import CHUNK_PATH_PATTERN

CSV_OPTIONS = {"quote": '"', "escape": '"'}
SPLIT_KEY = ["path", "split_start"]

# Hidden files that are safe to skip: markers, checksums and uploads in progress.
IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_(started|committed)_.*|\.DS_Store|.*\.(crc|tmp|part|_COPYING_)"
)
# A record with more lines than this is treated as having an unclosed quote.
MAX_RECORD_LINES = 100_000
# Processing a line in Python and materializing it costs about as much as scanning this many lines.
JOIN_COST_IN_SCANS = 6


def reject_hidden_files(spark: SparkSession, location: str) -> None:
    """Raise ``ValueError`` for a file that Spark would skip because it starts with _ or a dot."""
    filesystem, path = get_hadoop_path(spark, location)
    hidden_files = list(filesystem.globStatus(path.suffix("/[_.]*")) or [])
    if re.match(r"[_.*?\[{]", path.getName()):
        hidden_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter("[_.]*")
        hidden_files += filesystem.globStatus(path, hidden_filter) or []
    for status in hidden_files:
        name = status.getPath().getName()
        if (
            status.isFile()
            and status.getLen()
            and not IGNORED_FILE_PATTERN.fullmatch(name)
        ):
            raise ValueError(
                f"Spark cannot read {status.getPath().toString()}; rename {name!r}"
            )


def scan_lines(reader: DataFrameReader | DataStreamReader, location: str) -> DataFrame:
    """Read each line of the files at ``location``, with its file path and split offset."""
    return reader.text(location, lineSep="\n").select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


@dataclass(frozen=True)
class ScannedLines:
    """Materialized lines of complete files (``stored``) and per-split metadata (``splits``).

    Each split has its file's ``file_name``, ``header_text`` and ``width`` (column count), and
    ``has_header`` marks a file's first split. ``widest`` is the maximum width.
    ``plain_lines_are_few`` is true if there are too few non-toggle lines to justify a separate scan.
    """

    stored: DataFrame
    splits: DataFrame
    widest: int
    splits_are_few: bool
    plain_lines_are_few: bool

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> ScannedLines:
        """Read the lines of a file, a directory or a glob."""
        reject_hidden_files(spark, location)
        return cls.store(scan_lines(spark.read, location))

    @classmethod
    def store(cls, raw_lines: DataFrame) -> ScannedLines:
        """Materialize ``scan_lines`` output. Files are keyed by name, so names must be unique."""
        text = col("line_text")
        is_empty = (text == "") | (text == "\r") & ~col("path").rlike(
            CHUNK_PATH_PATTERN
        )
        # Each id increments only when it is evaluated, so filled_id skips empty lines.
        ids = {
            "line_id": monotonically_increasing_id(),
            "filled_id": when(~is_empty, monotonically_increasing_id()),
        }
        lines = materialize(_with_quote_toggles(raw_lines.withColumns(ids)), "lines")
        splits = checkpoint(_compute_split_metadata(lines))
        duplicate_expr, cr_only_expr = (
            F.max(when(condition, col("file_name")))
            for condition in (
                col("is_namesake"),
                expr("NOT is_piece AND header_text LIKE '%\r%'"),
            )
        )
        few_plain = F.sum("plain_lines") * JOIN_COST_IN_SCANS < F.sum("lines")
        stats = splits.coalesce(1).agg(
            duplicate_expr,
            cr_only_expr,
            F.max("width"),
            is_broadcastable_expr(splits),
            few_plain,
        )
        duplicate_name, cr_only_file, max_width, is_broadcastable, has_few_plain = (
            stats.first()
        )
        if duplicate_name is not None:
            raise ValueError(f"Several source files are named {duplicate_name!r}")
        if cr_only_file is not None:
            raise ValueError(
                f"The lines of {cr_only_file!r} end in CR, not in LF or CRLF"
            )
        return cls(lines, splits, max_width or 1, is_broadcastable, bool(has_few_plain))

    def records(self, multiline: bool = False, **file_cols: Column) -> DataFrame:
        """Return each record's ``file_name``, ``line_no`` and ``line_text``, plus ``file_cols``.

        ``source_row_number`` numbers the non-empty, non-header lines by file name and line number.
        With ``multiline``, a line break inside quotes is part of the field and a record is numbered
        by its first line. Multiline records are merged and materialized eagerly.
        """
        meta_cols = ["first_line_id", "file_name", "is_piece", *file_cols]
        offset_cols = ["line_shift", "record_shift", "toggle_shift"]
        splits = self.splits.withColumns(file_cols).select(
            *SPLIT_KEY, *meta_cols, *offset_cols
        )
        lines = (
            self.join(self.stored, splits, SPLIT_KEY, "inner")
            .where("split_start > 0 OR line_id > first_line_id")
            .withColumn("line_no", col("line_id") + col("line_shift"))
            .withColumn("source_row_number", col("filled_id") + col("record_shift"))
        )
        records = (
            self._joined_within_quotes(lines, splits.select(*meta_cols))
            if multiline
            else lines
        )
        return records.where(col("source_row_number").isNotNull()).select(
            "file_name",
            "line_no",
            "source_row_number",
            _strip_line_ending("line_text"),
            *file_cols,
        )

    def join(
        self, rows: DataFrame, meta_df: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join ``rows`` to split or file metadata that is no larger than ``splits``."""
        if self.splits_are_few:
            return rows.join(broadcast(meta_df), list(keys), how)
        return salted_join(rows, meta_df, keys, how)

    def fields(self, column: str) -> Column:
        """Split a line into fields covering the widest header, using the CSV parser if quoted."""
        positions = [f"_{index}" for index in range(self.widest)]
        record = from_csv(
            column, ", ".join(f"{name} string" for name in positions), CSV_OPTIONS
        )
        # The lambda ensures the line is parsed once rather than once per field.
        fields = transform(
            array(record), lambda row: array(*(row[p] for p in positions))
        )[0]
        return when(col(column).contains('"'), fields).otherwise(split(column, ","))

    def column_names(self) -> Column:
        """Return the column names in a split's header."""
        return F.slice(self.fields("header_text"), 1, "width")

    def _joined_within_quotes(self, lines: DataFrame, splits: DataFrame) -> DataFrame:
        """Merge multiline records within each partition, shuffling only incomplete fragments.

        Single-line records bypass the merge via a second scan, unless too few to justify it.
        """
        lines = lines.withColumn("toggles", col("toggles") + col("toggle_shift"))
        is_single_line = ~col("is_toggle") & (col("toggles") % 2 == 0)
        lines = lines.withColumn("stands_alone", is_single_line)
        skip_merge = lit(False) if self.plain_lines_are_few else col("stands_alone")
        merged_df = materialize(
            _merge_lines_into_fragments(lines.where(~skip_merge)), "runs"
        )
        fragments = self.join(merged_df, splits, ["first_line_id"], "inner")
        file_cols = splits.drop("first_line_id").columns
        output_cols = [*file_cols, "line_no", "source_row_number", "line_text"]
        return (
            lines.where(skip_merge)
            .select(*output_cols)
            .unionByName(fragments.where("is_whole").select(*output_cols))
            .unionByName(_assemble_records(fragments.where("NOT is_whole"), file_cols))
        )


def _with_quote_toggles(lines: DataFrame) -> DataFrame:
    """Add ``is_toggle`` and ``toggles``, the number of preceding toggles in the partition."""
    unquoted = replace("line_text", lit('"'), lit(""))
    is_toggle = (octet_length("line_text") - octet_length(unquoted)) % 2 == 1
    # Each branch's id counts only the lines that reach it. The counter is the id's lower 33 bits.
    toggle_count = when(
        col("is_toggle"), monotonically_increasing_id() % 2**33
    ).otherwise(col("line_id") - monotonically_increasing_id())
    return lines.withColumn("is_toggle", is_toggle).withColumn("toggles", toggle_count)


def _strip_line_ending(name: str) -> Column:
    """Strip the CR left by a CRLF ending. Archived lines are already stripped."""
    has_crlf = col(name).endswith("\r") & ~col("is_piece")
    return when(has_crlf, left(name, length(name) - 1)).otherwise(col(name)).alias(name)


def _compute_split_metadata(lines: DataFrame) -> DataFrame:
    """Compute each split's file metadata and offsets from ids to line, record and toggle numbers.

    The windows run in a single task over one row per split, which is only as many rows as Spark
    already lists to plan the scan.
    """
    split_stats = lines.groupBy(*SPLIT_KEY).agg(
        F.min("line_id").alias("first_line_id"),
        count("*").alias("lines"),
        F.max("filled_id").alias("last_filled_id"),
        count("filled_id").alias("filled_lines"),
        min_by("line_text", "line_id").alias("first_text"),
        min_by(col("filled_id").isNotNull(), "line_id").alias("opens_filled"),
        F.min("toggles").alias("toggles_before"),
        count_if("is_toggle").alias("toggles"),
        min_by("is_toggle", "line_id").alias("opens_toggled"),
        # Including mode makes Spark use hash aggregation; min_by alone would sort the lines.
        mode(col("split_start") == 0).alias("opens_path"),
    )
    base_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    chunk_meta = split("first_text", ",", 2)
    is_chunk = col("is_piece")
    encoded_name = when(is_chunk, chunk_meta[0]).otherwise(base_name)
    header = when(is_chunk, get(chunk_meta, 1)).otherwise(
        _strip_line_ending("first_text")
    )
    first_line = coalesce(
        regexp_extract("path", CHUNK_PATH_PATTERN, 1).try_cast("long"), lit(1)
    )
    path_window = Window.partitionBy("path").orderBy("split_start")
    file_window = Window.partitionBy("file_name").orderBy(
        "first_line", "path", "split_start"
    )
    # Paths are never null, so this window spans all splits.
    global_window = Window.partitionBy(isnull("path")).orderBy(
        "file_name", "first_line", *SPLIT_KEY
    )
    start_line = col("first_line") + F.sum("lines").over(path_window) - col("lines")
    record_count = expr("filled_lines - int(opens_path AND opens_filled)")
    running_toggles = F.sum(expr("toggles - int(opens_path AND opens_toggled)")).over(
        file_window
    )
    is_duplicate_name = lag("first_line").over(file_window) == col("first_line")
    return (
        split_stats.coalesce(1)
        .withColumns(
            {
                "is_piece": col("path").rlike(CHUNK_PATH_PATTERN),
                "first_line": first_line,
            }
        )
        .withColumn("file_name", url_decode(first(encoded_name).over(path_window)))
        .withColumn(
            "header_text", regexp_replace(first(header).over(file_window), "^﻿", "")
        )
        .select(
            *SPLIT_KEY,
            "file_name",
            "is_piece",
            "header_text",
            "first_line_id",
            "lines",
            (col("lines") - col("toggles")).alias("plain_lines"),
            size(split(regexp_replace("header_text", '"[^"]*"', ""), ",")).alias(
                "width"
            ),
            (row_number().over(file_window) == 1).alias("has_header"),
            (col("opens_path") & is_duplicate_name).alias("is_namesake"),
            (start_line - col("first_line_id")).alias("line_shift"),
            (F.sum(record_count).over(global_window) - col("last_filled_id")).alias(
                "record_shift"
            ),
            (running_toggles - col("toggles") - col("toggles_before")).alias(
                "toggle_shift"
            ),
        )
    )


def _merge_lines_into_fragments(lines: DataFrame) -> DataFrame:
    """Merge consecutive lines of the same ``record`` within a partition into one fragment.

    A fragment has ``is_whole`` set if it contains both toggles of its record or is a single-line
    record (``stands_alone``). The rest are very long or at split boundaries, so a scan for them
    skips most pages.
    """
    passthrough_cols = ["first_line_id", "record", "line_no", "source_row_number"]

    def find_fragment_starts(batch: pa.RecordBatch) -> np.ndarray:
        split_id, record_id, line_no = (
            batch[name].to_numpy() for name in passthrough_cols[:3]
        )
        is_boundary = (
            (np.diff(split_id) != 0)
            | (np.diff(record_id) != 0)
            | (np.diff(line_no) != 1)
        )
        is_single_line = batch["stands_alone"].to_numpy(zero_copy_only=False)
        return np.flatnonzero(
            np.concatenate([[True], is_boundary | is_single_line[:-1]])
        )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Carry over a batch's last fragment, which may continue, unless it is the only one."""
        carryover = []
        for incoming in filter(len, batches):
            (batch,) = (
                pa.Table.from_batches([*carryover, incoming])
                .combine_chunks()
                .to_batches()
            )
            end = find_fragment_starts(batch)[-1] or len(batch)
            yield batch.slice(0, end)
            carryover = [batch.slice(end)]
        yield from carryover

    def merge_adjacent_lines(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, align_batches(batches)):
            starts, texts = find_fragment_starts(batch), batch["line_text"]
            offsets = np.append(starts, len(batch))
            toggle_counts = np.add.reduceat(
                batch["is_toggle"].cast(pa.int8()).to_numpy(), starts
            )
            is_closed = (toggle_counts == 2) & (np.diff(offsets) <= MAX_RECORD_LINES)
            fragments = pa.LargeListArray.from_arrays(offsets, texts)
            yield pa.RecordBatch.from_pydict(
                {
                    **{name: batch[name].take(starts) for name in passthrough_cols},
                    "last_line_no": batch["line_no"].take(offsets[1:] - 1),
                    "line_text": pc.binary_join(fragments, pa.scalar("\n", texts.type)),
                    "is_whole": pc.or_(is_closed, batch["stands_alone"].take(starts)),
                }
            )

    numeric_ddl = ", ".join(
        f"{name} long" for name in [*passthrough_cols, "last_line_no"]
    )
    return (
        lines.withColumn("record", expr("toggles div 2"))
        .select(*passthrough_cols, "is_toggle", "stands_alone", "line_text")
        .mapInArrow(
            merge_adjacent_lines, f"{numeric_ddl}, line_text string, is_whole boolean"
        )
    )


def _assemble_records(runs: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Assemble fragments into records. An oversized record raises before its text is shuffled."""
    grouped = runs.groupBy(*file_cols, "record")
    position_aggs = [
        F.min(name).alias(name) for name in ("line_no", "source_row_number")
    ]
    line_ranges = grouped.agg(
        *position_aggs, F.max("last_line_no").alias("last_line_no")
    )
    oversized_df = line_ranges.where(
        col("last_line_no") - col("line_no") >= MAX_RECORD_LINES
    )
    error_message = format_string(
        "Unclosed quote in line %s of %s", "line_no", "file_name"
    )
    oversized_df.select(raise_error(error_message)).collect()
    sorted_fragments = sort_array(collect_list(struct("line_no", "line_text")))
    text = array_join(sorted_fragments["line_text"], "\n").alias("line_text")
    return grouped.agg(*position_aggs, text).drop("record")
