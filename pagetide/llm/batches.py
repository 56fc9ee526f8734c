"""Helpers for applying vectorised functions to Arrow batches in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.llm.frames import named, exclude_columns
from pagetide.session import add_library_to_worker_path

CHUNK_BYTES = 2 * 1024 * 1024
CHUNK_ROWS = 16_384
# Keep batches small: the JVM and Python hold several off-heap copies of each one.
BATCH_BYTES = 4 * CHUNK_BYTES

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, object]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most `CHUNK_ROWS` rows and, excluding the last row, `CHUNK_BYTES`."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + CHUNK_BYTES // CHUNK_ROWS
        chunk_ids = (np.cumsum(sizes) - sizes) // CHUNK_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like `mapInArrow`, but `func` yields mappings from column names to arrays or lists."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused across tasks, so their allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    _configure_workers(df.sparkSession)
    return df.mapInArrow(map_partition, spark_schema)


def with_batch_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    compute: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    keep_columns: Sequence[str],
    resolve_column: Callable[[str], Column] = named,
) -> DataFrame:
    """Return `keep_columns`, then the `output_ddl` columns computed from `inputs`, for each row.

    The first input is the text column used to size chunks. An output replaces a kept column of the
    same name. Pass `resolve_column` if the kept columns are not top-level columns of `df`.
    """
    output_schema = StructType.fromDDL(output_ddl)
    passthrough = exclude_columns(keep_columns, output_schema.names)
    aliases = [f"_kept_{i}" for i in range(len(passthrough))]
    input_df = df.select(
        *(column.alias(name) for name, column in inputs.items()),
        *(
            resolve_column(name).alias(alias)
            for name, alias in zip(passthrough, aliases)
        ),
    )
    text_column = next(iter(inputs))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, text_column):
            yield {**{name: chunk[name] for name in aliases}, **compute(chunk)}

    schema = StructType([*input_df.schema.fields[len(inputs) :], *output_schema.fields])
    return map_batches(input_df, process_batches, schema).toDF(
        *passthrough, *output_schema.names
    )


def _configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already set, and make the library importable by local workers.

    Neither setting is restored afterwards, because the DataFrame is evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    add_library_to_worker_path(spark)
