"""Running numpy or plain Python over text columns inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema


def ship_code() -> None:
    """Send this package's functions along with the jobs that use them: executors need no installed copy."""
    import corpusflow.llm

    cloudpickle.register_pickle_by_value(corpusflow.llm)


def map_text(df: DataFrame, columns: list[str], schema: str,
             function: Callable[[pa.RecordBatch], pa.RecordBatch | list]) -> DataFrame:
    """Apply ``function`` to each Arrow batch of ``columns``; no shuffle.

    ``function`` returns the arrays of ``schema`` in order.
    """
    ship_code()
    names = df.sparkSession.createDataFrame([], schema).columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(function(batch), names=names)

    return df.select(*columns).mapInArrow(run, schema)


BATCH_BYTES = 1 << 18  # streamed rows leave a task in batches of about this size: more may not fit the connection at once


def stream_rows(df: DataFrame, rows_of: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``rows_of`` to the rows of each partition, in order and as dictionaries; missing values are null."""
    ship_code()
    layout = df.sparkSession.createDataFrame([], schema).schema
    arrow = to_arrow_schema(layout)

    def batches_of(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += 200 + sum(len(v) for v in row.values() if isinstance(v, (str, bytes)))
            if size > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(held, arrow)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches_of(rows_of(row for batch in batches for at in range(0, len(batch), 256)
                                  for row in batch.slice(at, 256).to_pylist()))

    return df.mapInArrow(run, layout)


def utf8_values(column: pa.Array) -> list[bytes | None]:
    """The texts of a string column as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()
