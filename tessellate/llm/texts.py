"""Shared steps of the text operators: applying a function to whole texts, bounded samples, span lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.words import slices
from tessellate.session import ship_package

Span = tuple[str, int, int]
#: Column types that ``map_texts`` returns. Left to Arrow, the type of a column without any value would differ from that of others.
TYPES = {"string": pa.string(), "long": pa.int64(), "double": pa.float64(), "array<array<double>>": pa.list_(pa.list_(pa.float64()))}


def map_texts(
    docs: DataFrame,
    function: Callable[[list[str]], Sequence[Sequence]],
    fields: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply ``function`` to runs of whole texts and return ``id_column`` and its columns.

    ``function`` gets texts of a few megabytes together, a null as an empty
    text, and returns one sequence per field of ``fields`` (``name type, ...``,
    with the types of ``TYPES``).
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("_text"))
    names, types = zip(*((name, TYPES[kind]) for name, kind in map(str.split, fields.split(", "))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["_text"]):
                columns = function([t or "" for t in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([batch["_id"].slice(at, len(texts)), *map(pa.array, columns, types)], ["_id", *names])

    return rows.mapInArrow(run, f"_id {rows.schema['_id'].dataType.simpleString()}, {fields}").withColumnRenamed("_id", id_column)


def sample_rows(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """The rows with the ``most`` smallest hashes of their id: the same ones at every run, all rows if there are no more."""
    chosen = rows.select(id_column).orderBy(F.xxhash64(id_column), id_column).limit(most)
    return rows.join(F.broadcast(chosen.distinct()), id_column, "left_semi")


def span_list(spans: list[Span], kinds: Sequence[str]) -> str:
    """``kind:start:end`` by start, then kind in the given order, then end, joined by commas."""
    order = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(set(spans), key=lambda s: (s[1], order[s[0]], s[2])))
