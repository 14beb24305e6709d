"""Helpers that add computed columns to DataFrames in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tickframe.session import ship_package, work_location


PIECE_BYTES = 2_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def other_columns(df: DataFrame, taken: Sequence[str]) -> list[str]:
    """Quoted names of the columns of ``df`` that don't clash with ``taken``, whatever their case."""
    names = {name.lower() for name in taken}
    return [f"`{name.replace('`', '``')}`" for name in df.columns if name.lower() not in names]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about ``PIECE_BYTES``, as Python values take many times the room of Arrow's."""
    for batch in batches:
        rows = max(1, int(batch.num_rows * PIECE_BYTES / max(batch.nbytes, PIECE_BYTES)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def add_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    added: StructType,
    start: Callable[[], Callable[..., Sequence]],
) -> DataFrame:
    """``df`` with the columns of ``added``, computed batch by batch.

    ``start`` runs once per task and returns the function that turns the input
    columns of a batch (Arrow arrays) into the added columns (Arrow arrays or lists).
    A column of ``df`` named like an added one is replaced.
    """
    ship_package(df.sparkSession)
    kept = other_columns(df, added.names)
    given = df.select(*kept, *[column.alias(f"_input_{i}") for i, column in enumerate(inputs)])
    schema = StructType(given.schema.fields[: len(kept)] + added.fields)
    types = [to_arrow_type(field.dataType) for field in added]
    names, n_kept = schema.names, len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in _pieces(batches):
            made = compute(*batch.columns[n_kept:])
            arrays = [x if isinstance(x, pa.Array) else pa.array(x, kind) for x, kind in zip(made, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:n_kept], *arrays], names=names)

    return given.mapInArrow(run, schema)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a table in the shared work folder: computed once, and safe when executors are lost.

    Spark keeps the shuffle files of a finished job until the driver collects garbage,
    which a driver with little to do may not for hours; so it is asked to.
    """
    path = work_location(df.sparkSession, job)
    df.write.parquet(path)
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(column: Column) -> Column:
    """``column`` with only A-Z in lower case, where ``lower`` also changes other letters."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(column) == F.char_length(column), F.lower(column)).otherwise(F.translate(column, upper, upper.lower()))


def sha256_hex(column: Column) -> Column:
    """Lower-case hex SHA-256 of a string column's UTF-8 bytes."""
    return F.sha2(column.cast("binary"), 256)
