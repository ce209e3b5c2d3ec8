"""Apply a Python function to each row of a DataFrame with a small number of large rows, such as files."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_MAX_ROWS = 10_000
BATCH_MAX_CHARS = 4 * 1024 * 1024


def flat_map(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``func`` with each row's values and stream the resulting tuples in size-limited Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=arrow_schema
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for result in func(*(value.as_py() for value in values)):
                    buffer.append(result)
                    buffered_chars += sum(
                        len(field) for field in result if isinstance(field, str | bytes)
                    )
                    if (
                        buffered_chars >= BATCH_MAX_CHARS
                        or len(buffer) >= BATCH_MAX_ROWS
                    ):
                        yield to_batch(buffer)
                        buffer, buffered_chars = [], 0
        if buffer:
            yield to_batch(buffer)

    return df.mapInArrow(map_batches, schema)
