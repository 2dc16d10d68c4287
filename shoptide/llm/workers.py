"""Run NumPy code on the executors, processing text in small slices to bound memory usage."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shoptide
from shoptide.files import Location
from shoptide.llm.arrays import lengths_to_offsets
from shoptide.session import new_scratch_dir

SLICE_BYTES = 1 << 20
SLICE_ROWS = 4096


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors via shared storage, so they don't need it installed."""
    package_dir = Path(shoptide.__file__).parent
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was submitted as an archive with the application, so the executors already have it.
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
            )
    target = Location(spark, f"{new_scratch_dir(spark)}.zip")
    target.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target.path)


def sanitize_utf8(column: str) -> Column:
    """Cast a column to string, substituting the Unicode replacement character for invalid UTF-8 sequences."""
    return F.make_valid_utf8(F.col(column).cast("string")).alias(column)


def iter_slices(
    texts: pa.Array, most_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within ``most_bytes`` and ``max_rows``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def with_text_fields(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], list],
    fields: str,
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in the DDL schema ``fields``. ``func`` maps a slice of ``column`` to one array per field.

    Only that text column is serialized to the Python workers, and no shuffle is needed.
    """
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(fields)

    @F.arrow_udf(fields)
    def compute_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts, most_bytes):
                yield pa.record_batch(func(texts[row_slice]), schema).to_struct_array()

    computed = compute_fields(sanitize_utf8(column))
    return df.withColumns({name: computed[name] for name in schema.names})


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], list],
    fields: str,
    most_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices sized by the ``text`` column. It returns any number of rows as one array per field."""

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return (
            func(batch[row_slice])
            for batch in batches
            for row_slice in iter_slices(batch["text"], most_bytes)
        )

    return map_batches(df, process_slices, fields)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    fields: str,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It yields each output batch as one array per field."""
    ship_library(df.sparkSession)
    schema = ddl_to_arrow_schema(fields)
    return df.mapInArrow(
        lambda batches: (pa.record_batch(arrays, schema) for arrays in func(batches)),
        fields,
    )


def ddl_to_arrow_schema(fields: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(fields))
