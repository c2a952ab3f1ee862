"""Plain-text files read with a gapless line index in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiflow.operators.numbering import number_rows


def read_numbered_lines(spark: SparkSession, path: str | list[str], *, per_file: bool = False, line_end: str | None = None) -> DataFrame:
    """Rows ``(file_path, line_index, line)`` for every line under ``path``.

    ``path`` may be a list: the files of all of them are read together, with
    duplicates kept (one split spread over several shard folders).

    ``line_index`` is 0-based and gapless, ordered by file path and then
    position in the file; with ``per_file`` it restarts at 0 in each file.  Lines
    end at LF, CR or CRLF, or only at ``line_end`` if given.
    Each input split is one numbering block: within a split, rows arrive in
    file order, which the scan-time id preserves, so no file is funnelled
    through a single task.
    """
    raw = spark.read.text(path, lineSep=line_end).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_scan_order"),
    )
    if per_file:
        numbered = number_rows(
            raw,
            ["block_start", "_scan_order"],
            group_by=["file_path"],
            blocks={"_split": F.col("block_start")},
            index_col="line_index",
        )
    else:
        numbered = number_rows(
            raw,
            ["file_path", "block_start", "_scan_order"],
            blocks={"_file": F.col("file_path"), "_split": F.col("block_start")},
            index_col="line_index",
        )
    return numbered.select("file_path", "line_index", "line")
