"""Running per-text Python measures in Arrow batches, and staging tables on shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagatlas.sources.tables import staged as staged

#: Texts of about this many characters are measured together; more only adds memory.
SLICE_CHARS = 4_000_000

_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "double": pa.float64(),
                "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()), "array<int>": pa.list_(pa.int32()),
                "array<double>": pa.list_(pa.float64()), "binary": pa.binary()}


def _slices(texts: pa.Array, chars: int) -> Iterator[list]:
    part, size = [], 0
    for text in texts:
        # arrays of numbers come as numpy arrays
        part.append(text.as_py() if not isinstance(text, pa.ListScalar) or not text.is_valid else text.values.to_numpy())
        size += len(part[-1]) if part[-1] is not None else 0
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def text_measure(fields: dict[str, str], start: Callable[[], Callable[[list], list[Sequence]]],
                 slice_chars: int = SLICE_CHARS):
    """A column function giving each text a struct of ``fields`` (name -> type).

    ``start`` runs once per task and returns a function from a list of texts
    (``None`` for null) to one tuple of field values per text.  The function
    sees whole texts, about ``slice_chars`` characters at a time.
    """
    types = [_ARROW_TYPES[kind] for kind in fields.values()]
    names = list(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        measure = start()
        for batch in batches:
            rows = [row for part in _slices(batch, slice_chars) for row in measure(part)]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.StructArray.from_arrays(
                [pa.array(values, kind) for values, kind in zip(columns, types, strict=True)], names=names)

    udf = F.arrow_udf(run, ", ".join(f"`{name}` {kind}" for name, kind in fields.items()))
    # marked so that a filter on a measure is not pushed below it and measured twice
    udf = udf.asNondeterministic()
    return lambda text: udf(F.col(text).cast("string") if isinstance(text, str) else text)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def where_among(table: DataFrame, number: str, wanted: DataFrame, among: bool = True) -> DataFrame:
    """The rows of ``table`` whose integer ``number`` is in the one column of ``wanted``, or those where it isn't.

    What is wanted is sent to the rows as bits, one for each number there can be, so that ``table`` is never shuffled.
    Numbers given by ``monotonically_increasing_id`` take about one bit per row.
    """
    bucket, bits = free_name(table, "bucket"), free_name(table, "bits")
    one = F.col(wanted.columns[0])
    maps = (wanted.select(F.bitmap_bucket_number(one).alias(bucket), F.bitmap_bit_position(one).alias("bit"))
            .repartition(bucket).groupBy(bucket).agg(F.bitmap_construct_agg("bit").alias(bits)))
    place = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring(bits, F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    located = table.withColumn(bucket, F.bitmap_bucket_number(number))
    return located.join(F.broadcast(maps), bucket, "left").where(found if among else ~found).drop(bucket, bits)
