"""Read CSV files with Spark's CSV source, allowing a different header in each file.

Headers are read as ordinary records and used to resolve column positions per file. Every scan
returns ``record_no`` (1-based within each file), the raw ``line``, the requested columns as strings
(null if missing), and two error flags: ``extra_cells`` and ``broken_quotes``. Regardless of file
size, an unclosed quote makes the following lines part of its record; ``line`` contains all of them.
"""

import math
import re
from collections.abc import Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.cells import nullify_na
from cardledger.functions.csv_text import (
    has_malformed_quotes,
    has_extra_cells,
    split_cells,
    split_records,
    unquoted,
    strip_byte_order_mark,
    strip_carriage_return,
)
from cardledger.operators.keyed import broadcast_if_small, null_safe_join
from cardledger.operators.records import add_pushdown_barrier
from cardledger.schema import FIELDS
from cardledger.session import checkpoint_and_observe, apply_tuning_defaults

LARGE_FILE_BYTES = 32 * 1024 * 1024
SMALL_FILE_BYTES = 32 * 1024
FILES_PER_TASK = 1_000
BYTES_PER_TASK = 8 * 1024 * 1024

_RECORD_NO_BITS = 40
_READ_OPTIONS = {
    "columnNameOfCorruptRecord": "line",
    "columnPruning": False,
    "escape": '"',
    "nullValue": "\uffff",
}
_VERBATIM_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def scan_file_contents(files: DataFrame, columns: Sequence[str] = FIELDS) -> DataFrame:
    """Parse one CSV file per row from the ``content`` column, preserving the other columns.

    File sizes are skewed, so records are repartitioned before they are split into cells.
    """
    other_cols = [name for name in files.columns if name != "content"]
    with_lines = files.select(
        *other_cols, split_records(F.col("content")).alias("_lines")
    )
    with_positions = _with_column_positions(
        with_lines, strip_carriage_return(F.get("_lines", 0)), columns
    )
    records = (
        add_pushdown_barrier(with_positions, "_lines", "_width", "_places")
        .select(
            *other_cols,
            "_width",
            "_places",
            F.posexplode("_lines").alias("record_no", "line"),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("record_no", F.col("record_no").cast("bigint"))
        .withColumn("line", strip_carriage_return(F.col("line")))
        .repartition(*other_cols, F.shiftright("record_no", 10))
    )
    records = add_pushdown_barrier(
        records.withColumn("_cells", split_cells(F.col("line"))), "_cells"
    )
    return _with_fields(
        records, {name: unquoted(_get_cell(i)) for i, name in enumerate(columns)}
    )


def scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] = FIELDS,
    large_file_bytes: int = LARGE_FILE_BYTES,
    sizes: Sequence[int] = (),
) -> DataFrame:
    """Scan files and folders, adding each record's ``path`` and ``modified_at``.

    A first pass finds the headers and counts the records; no record is shuffled or copied. If any
    file exceeds ``large_file_bytes`` and every line is a record, files are read in parallel
    blocks. Otherwise each file is streamed by a single task. Both modes return the same records.

    Passing the ``sizes`` of all files avoids a listing and lets many small files share a task.
    """
    apply_tuning_defaults(spark)
    paths = [_escape_glob(path) for path in paths]
    may_be_large = not sizes or max(sizes) > large_file_bytes
    in_blocks = may_be_large and _can_read_in_blocks(spark, paths, large_file_bytes)

    def read(num_columns: int) -> DataFrame:
        if sizes:
            return _read_records_by_file_size(
                spark, paths, sizes, num_columns, in_blocks
            )
        return _read_records(spark, paths, num_columns, in_blocks)

    blocks = _with_column_positions(
        _compute_block_offsets(read(0)), F.col("header"), columns
    )
    blocks, (block_count, max_columns) = checkpoint_and_observe(
        blocks, F.struct(F.count("*"), F.max("_width"))
    )
    records = read(max_columns or 0)
    records = (
        null_safe_join(
            records, broadcast_if_small(blocks, block_count), ["path", "block"]
        )
        .withColumn("record_no", F.col("nth") + F.col("shift"))
        .filter(F.col("record_no") > 0)
        .drop("block", "nth", "shift", "header")
    )
    return _with_fields(
        records,
        {name: _strip_trailing_cr(_get_cell(i)) for i, name in enumerate(columns)},
    )


def read_export(
    spark: SparkSession, path: str, order_column: str | None = None
) -> DataFrame:
    """Read an export (a file or a folder of part files) and number its records in ``row_no``.

    Records are numbered by file name and position, or by ``order_column`` if given. That column
    must hold a unique integer for every record; use ``check_order_column`` to validate it.
    """
    if order_column:
        df = scan_files(spark, [path], (*FIELDS, order_column))
        missing_order_error = F.raise_error(
            F.concat(F.lit(f"no {order_column} in "), "line")
        )
        order_value = F.col(order_column).try_cast("bigint")
        return df.withColumn("row_no", F.coalesce(order_value, missing_order_error))
    df = scan_files(spark, [path])
    # The unpartitioned window sorts only paths, which the driver already holds to plan the scan.
    file_no = F.row_number().over(Window.orderBy("path")).cast("bigint") - 1
    files = _list_files(spark.read, path).select("path", file_no.alias("_file_no"))
    files = broadcast_if_small(*checkpoint_and_observe(files))
    row_no = F.shiftleft("_file_no", _RECORD_NO_BITS) + F.col("record_no")
    return (
        null_safe_join(df, files, ["path"])
        .withColumn("row_no", row_no)
        .drop("_file_no")
    )


def check_order_column(spark: SparkSession, path: str, order_column: str) -> None:
    """Raise if ``order_column`` has duplicate values, which would make record order ambiguous."""
    value_counts = read_export(spark, path, order_column).groupBy("row_no").count()
    if duplicate := value_counts.filter(F.col("count") > 1).first():
        raise ValueError(
            f"{order_column} is {duplicate.row_no} in several records of {path}"
        )


def watch_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream the ``location``, ``length``, ``path`` and ``modified_at`` of arriving files.

    Files must be fully written before they are moved in. Spark skips ``Folder.unread_files``.
    """
    apply_tuning_defaults(spark)
    return _list_files(spark.readStream, path)


def write_export(df: DataFrame, path: str) -> None:
    """Write a folder of CSV part files, each with a header, preserving cell values verbatim."""
    df.write.csv(path, header=True, **_VERBATIM_CSV_OPTIONS)


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ]


def _list_files(reader, path: str) -> DataFrame:
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # Moved files keep their old modification time, so effectively disable the file age limit.
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    files = reader.load(_escape_glob(path), "binaryFile", schema)
    return files.select(
        F.col("path").alias("location"), "length", *_file_metadata_columns()
    )


def _estimate_scan_tasks(spark: SparkSession, sizes: Sequence[int]) -> int:
    """Estimate the task count; Spark's per-file open cost yields too many tasks for small files."""
    required_tasks = len(sizes) / FILES_PER_TASK + sum(sizes) / BYTES_PER_TASK
    cores = spark.sparkContext.defaultParallelism
    return cores * math.ceil(required_tasks / cores)


def _can_read_in_blocks(
    spark: SparkSession, paths: list[str], large_file_bytes: int
) -> bool:
    """Return whether any file is large and all files can safely be split into blocks.

    In block mode, Spark ends a record at every line break and skips whitespace-only lines.
    """
    lines = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    line = F.col("value")
    if lines.filter(F.col("_metadata.file_size") > large_file_bytes).isEmpty():
        return False
    is_blank = line.rlike(r"^(?!\r\z)[\x00-\x20]+\z")
    return lines.filter(
        has_malformed_quotes(strip_carriage_return(line)) | is_blank
    ).isEmpty()


def _read_records_by_file_size(
    spark: SparkSession,
    paths: list[str],
    sizes: Sequence[int],
    num_columns: int,
    in_blocks: bool,
) -> DataFrame:
    """Call ``_read_records`` per size group, avoiding a 2 MB parser buffer for each small file."""
    scans = []
    for is_small, options in (
        (False, {}),
        (True, {"inputBufferSize": SMALL_FILE_BYTES}),
    ):
        mask = [(size < SMALL_FILE_BYTES) == is_small for size in sizes]
        if any(mask):
            records = _read_records(
                spark, [*compress(paths, mask)], num_columns, in_blocks, **options
            )
            scans.append(
                records.coalesce(_estimate_scan_tasks(spark, [*compress(sizes, mask)]))
            )
    return reduce(DataFrame.union, scans)


def _read_records(
    spark: SparkSession,
    paths: list[str],
    num_columns: int,
    in_blocks: bool,
    **options: int,
) -> DataFrame:
    """Read the ``line`` and first ``num_columns`` cells of each non-empty record.

    ``nth`` increases by one for each record within a block.

    Spark exposes raw text only for records that do not match the schema. An extra boolean column
    forces a mismatch for nearly all records, including any that could be mistaken for empty. For
    the rest, ``line`` is rebuilt from the parsed cells.
    """
    cell_cols = [f"_{i}" for i in range(num_columns)]
    schema = (
        "".join(f"{name} string, " for name in cell_cols)
        + "surplus boolean, line string"
    )
    reader = spark.read.schema(schema).options(**_READ_OPTIONS, **options)
    reader = reader.options(
        multiLine=not in_blocks, lineSep="\n", recursiveFileLookup=True
    )
    # Send the paths as one string; a list would need a JVM round trip per path.
    jvm_paths = spark._jvm.java.util.regex.Pattern.compile("\0").split("\0".join(paths))
    records = (
        DataFrame(reader._jreader.csv(jvm_paths), spark) if paths else reader.csv(paths)
    )
    line = strip_carriage_return(
        F.coalesce(
            "line", F.to_csv(F.struct(*cell_cols, "surplus"), _VERBATIM_CSV_OPTIONS)
        )
    )
    block = F.col("_metadata.file_block_start").alias("block")
    cell_array = F.array(cell_cols).cast("array<string>").alias("_cells")
    return (
        records.select(*_file_metadata_columns(), block, line.alias("line"), cell_array)
        .filter(F.col("line") != "")
        .withColumn("nth", F.monotonically_increasing_id())
    )


def _compute_block_offsets(records: DataFrame) -> DataFrame:
    """Return each block's file ``header`` and its offset (``shift``) from ``nth`` to ``record_no``."""
    blocks = records.groupBy("path", "block").agg(
        F.count("*").alias("records"),
        F.max("nth").alias("last"),
        F.min_by("line", "nth").alias("first_line"),
    )
    cumulative_window = Window.partitionBy("path").orderBy("block")
    return blocks.select(
        "path",
        "block",
        (F.sum("records").over(cumulative_window) - 1 - F.col("last")).alias("shift"),
        strip_byte_order_mark(F.first("first_line").over(cumulative_window)).alias(
            "header"
        ),
    )


def _with_column_positions(
    files: DataFrame, header_line: Column, columns: Sequence[str]
) -> DataFrame:
    """Add the column count (``_width``) and the indexes of ``columns`` (``_places``, -1 if absent)."""
    header = F.col("_header")
    positions = F.array(
        *((F.array_position(header, name) - 1).cast("int") for name in columns)
    )
    files = files.withColumn("_header", F.transform(split_cells(header_line), unquoted))
    return files.withColumns({"_width": F.size(header), "_places": positions}).drop(
        "_header"
    )


def _get_cell(column_index: int) -> Column:
    return F.get("_cells", F.col("_places")[column_index])


def _strip_trailing_cr(cell: Column) -> Column:
    """Strip the carriage return that a CRLF line ending leaves on an unquoted last cell."""
    is_last = F.concat(F.lit(","), "line", F.lit("\r")).endswith(
        F.concat(F.lit(","), cell)
    )
    return F.when(cell.endswith("\r") & is_last, strip_carriage_return(cell)).otherwise(
        cell
    )


def _with_fields(records: DataFrame, cells: dict[str, Column]) -> DataFrame:
    line = F.col("line")
    error_flags = {
        "extra_cells": has_extra_cells(line, F.col("_width")),
        "broken_quotes": has_malformed_quotes(line),
    }
    fields = {name: nullify_na(F.col(name)) for name in cells}
    parsed = records.withColumns(cells | error_flags).drop(
        "_cells", "_places", "_width"
    )
    return add_pushdown_barrier(parsed, *cells, *error_flags).withColumns(fields)
