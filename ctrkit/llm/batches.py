"""Shared steps of the text operators: Arrow batches in and out, word hashes, and tables saved between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from ctrkit.session import run_dir

#: Rows handed to a function at once, so that a batch of long texts is not held several times over.
SLICE_ROWS = 250


def schema_of(spark_schema: str) -> StructType:
    return _parse_datatype_string(spark_schema)


def map_slices(df: DataFrame, start: Callable[[], Callable], schema: str) -> DataFrame:
    """Run a function over slices of `df`'s Arrow batches.

    `start()` runs once per task and returns the function. It gets one Python list per column of `df` and returns
    one sequence per column of `schema`; any number of rows may come back.
    """
    out = to_arrow_schema(schema_of(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(first, SLICE_ROWS)
                columns = function(*[c.to_pylist() for c in part.columns])
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, type=f.type) for c, f in zip(columns, out)],
                    schema=out)

    return df.mapInArrow(run, schema)


def worked_out(inputs: dict[str, Column], start: Callable[[], Callable], schema: str) -> Column:
    """A struct column that Python works out from `inputs`; all other columns of the row stay where they are.

    `start()` runs once per task and returns a function as in `map_slices`, which here gives one row for each row.
    """
    kind = schema_of(schema)
    out = to_arrow_schema(kind)

    @F.arrow_udf(returnType=kind)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = start()
        for batch in batches:
            parts = []
            for first in range(0, len(batch), SLICE_ROWS):
                columns = function(*[c.to_pylist() for c in batch.slice(first, SLICE_ROWS).flatten()])
                parts.append(pa.StructArray.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, out)], fields=list(out)))
            yield pa.concat_arrays(parts) if parts else pa.array([], type=pa.struct(list(out)))

    return run(F.struct(*[c.alias(name) for name, c in inputs.items()]))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table in the shared folder and read it back: later steps use it without computing it again."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def saved_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """`df` as a saved table that is deleted at the end of the block. What is needed of it later has to be saved by then."""
    spark, path = df.sparkSession, run_dir(df.sparkSession, name)
    df.write.parquet(path)
    yield spark.read.schema(df.schema).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words between blanks, tabs and line breaks (x20, x09 to x0D), with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
