"""JSON Lines export files, read as raw lines: `line_id`, `file_name` and `line_text`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelsync.operators.ordering import with_window_measures, row_number
from keelsync.session import materialize
from keelsync.sources.folders import Folder

# Subfolder name that distinguishes numbered files from plain text files.
_NUMBERED_LINES_MARKER = "numbered-lines"
# Percent-encodings for the escape character and the field and line delimiters.
_ESCAPES = [("%", "%25"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")]


def read_plain_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files, numbering lines from 1 by file path and then by position."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("scan_order"),
        F.col("value").alias("line_text"),
    )
    sort_columns = ["file_name", "split_start", "scan_order"]
    numbered = with_window_measures(
        materialize(lines), sort_columns, line_id=row_number()
    )
    return numbered.select("line_id", "file_name", "line_text")


def write_numbered_files(lines: DataFrame, folder: Folder) -> None:
    """Append tab-delimited text files, prefixing each line with its ID and source file name.

    The lines can then be read in any order and with any number of splits, without a shuffle.
    """
    line = F.concat_ws(
        "\t", "line_id", _escape_column("file_name"), _escape_column("line_text")
    )
    lines.select(line).write.mode("append").text((folder / _NUMBERED_LINES_MARKER).path)


def parse_export_lines(raw_lines: DataFrame) -> DataFrame:
    """Parse lines from a batch or streaming text source. Never fails on malformed content.

    Lines from `write_numbered_files` round-trip unchanged. Lines from any other file get that
    file's path and a null `line_id`, since a stream cannot assign line numbers.
    """
    path = F.col("_metadata.file_path")
    parts = F.split("value", "\t", 3)
    is_numbered = path.rlike(f"/{_NUMBERED_LINES_MARKER}/[^/]*$") & (F.size(parts) == 3)
    return raw_lines.select(
        F.when(is_numbered, parts[0].try_cast("bigint")).alias("line_id"),
        F.when(is_numbered, _unescape_column(parts[1]))
        .otherwise(path)
        .alias("file_name"),
        F.when(is_numbered, _unescape_column(parts[2]))
        .otherwise(F.col("value"))
        .alias("line_text"),
    )


def _escape_column(name: str) -> Column:
    text = F.col(name)
    for char, escaped in _ESCAPES:
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def _unescape_column(text: Column) -> Column:
    for char, escaped in reversed(_ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(char))
    return text
