"""Runtime helpers for corpus operators: session config, checkpointing and executor dependencies."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardledger.llm.arrays import split_batch
from cardledger.session import (
    materialize_parquet,
    get_checkpoint_dir,
    apply_tuning_defaults,
    unless_chosen,
)
from cardledger.sources.folder import Folder

SLICE_BYTES = 4 << 20

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20
_SAVE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
}

_contexts_with_library: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def save(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so it is computed once and survives executor loss."""
    apply_tuning_defaults(rows.sparkSession)
    with unless_chosen(rows.sparkSession, _SAVE_CONF):
        return materialize_parquet(rows, purpose)


def distribute_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    """Distribute a file to every executor and return its name for ``SparkFiles.get``."""
    path = _write_shared_file(spark, suffix, content)
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    payload_col: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batches of whole rows with about ``slice_bytes`` in ``payload_col``."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, payload_col, slice_bytes):
                yield from func(chunk)

    return prepare_python_workers(rows).mapInArrow(process_partition, schema)


def add_columns(
    rows: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    added_schema: str,
    keep: Sequence[Column | str] = ("*",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns plus those ``func`` derives from string or binary ``input_col``.

    ``added_schema`` is the DDL of the new columns, which replace ``keep`` columns of the same name.
    """
    added_fields = StructType.fromDDL(added_schema)
    packed_df = rows.select(F.struct(*keep).alias("kept"), input_col.alias("source"))

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [batch["kept"], *func(batch["source"])], ["kept", *added_fields.names]
        )

    schema = StructType([packed_df.schema["kept"], *added_fields])
    return unpack_struct(
        map_slices(packed_df, process_batch, schema, "source", slice_bytes),
        "kept",
        added_fields.names,
    )


def unpack_struct(
    rows: DataFrame, struct_col: str, added_cols: Iterable[str]
) -> DataFrame:
    """Flatten ``struct_col`` and append ``added_cols``, replacing fields of the same name.

    Operators pass the caller's columns through in a struct to avoid column name collisions.
    """
    merged = reduce(
        lambda struct, name: struct.withField(name, F.col(name)),
        added_cols,
        F.col(struct_col),
    )
    return rows.select(merged.alias("whole")).select("whole.*")


def prepare_python_workers(rows: DataFrame) -> DataFrame:
    """Ship this library to the session's Python workers and default to small Arrow batches."""
    spark = rows.sparkSession
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_library:
        spark.sparkContext.addPyFile(_write_shared_file(spark, "zip", _zip_library()))
        _contexts_with_library.add(spark.sparkContext)
    return rows


def _write_shared_file(spark: SparkSession, suffix: str, content: bytes) -> str:
    folder = Folder(spark, get_checkpoint_dir(spark))
    file_id = uuid.uuid4().hex
    relative_path = f"file-{file_id}/{file_id}.{suffix}"
    folder.create_file(relative_path, content)
    return folder.path(relative_path)


def _zip_library() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    return buffer.getvalue()
