"""Restore source CSV files from an archive table that holds one row per line."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lag,
    lit,
    repeat,
    sha2,
    url_encode,
    when,
)

from tallyhouse.cluster import shuffle_tasks

LINES_PER_CHUNK = 500_000

# Matches a chunk's path suffix and captures its starting line number in the original file.
CHUNK_PATH_PATTERN = r"/piece=[0-9a-f]{64}@([0-9]+)/[^/]+$"


def restore_files(
    lines: DataFrame, output_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> str:
    """Append the files in ``lines`` (file_name, line_no, line_text) to ``output_dir``; return it.

    Files are written in chunks to parallelize very large ones; ``sources.csv_lines`` reads the
    chunks back as one file. Chunks are named by hash because not every file name is a valid path.
    Each chunk starts with a metadata line: the URL-encoded file name, a comma and, in the first
    chunk, the header. Lines missing from the archive are restored as empty lines to preserve line
    numbers.
    """
    line_no = col("line_no")
    start_line = expr(
        f"1 + greatest(line_no - 2, 0) div {lines_per_piece} * {lines_per_piece}"
    )
    prev_line = lag("line_no").over(Window.partitionBy("piece").orderBy("line_no"))
    name_prefix = when(prev_line.isNull(), concat(url_encode("file_name"), lit(",")))
    padding = repeat(
        lit("\n"), (line_no - coalesce(prev_line + 1, start_line)).cast("int")
    )
    (
        lines.withColumn("piece", concat_ws("@", sha2("file_name", 256), start_line))
        .repartition(shuffle_tasks(lines.sparkSession), "piece")
        .withColumn("value", concat_ws("", name_prefix, padding, "line_text"))
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "value")
        .write.partitionBy("piece")
        .mode("append")
        .text(output_dir)
    )
    return output_dir
