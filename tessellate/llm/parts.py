"""Exchanges between numpy arrays of many documents.

Documents are dealt into parts by ranges of their id, so a place in the corpus
is a part and an index in it, and comparing places compares ids first. A part
asks about each distinct hash once, however often it occurs there: a value
that fills a third of the corpus costs as many entries as there are parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.session import ship_package


def n_parts(docs: DataFrame) -> int:
    """As many as the session has shuffle partitions, which users set by the size of their data."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def in_parts(docs: DataFrame, id_column: str, text_column: str, **columns: Column) -> DataFrame:
    """``part``, ``id`` (as bigint) and ``text`` of all rows that have an id; parts are ranges of ids with about as many rows. ``columns`` are kept too."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"), *(c.alias(n) for n, c in columns.items()))
    parts = n_parts(docs)
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts))) if parts > 1 else F.array(F.lit(0.5))
    bounds = rows.select(F.percentile_approx("id", shares, 10_000)).first()[0] or []
    cuts = F.array(*map(F.lit, sorted(set(bounds)))) if bounds and parts > 1 else F.array().cast("array<bigint>")
    return rows.select(F.size(F.filter(cuts, lambda cut: cut < F.col("id"))).alias("part"), "id", "text", *columns).filter("id IS NOT NULL")


def in_order(table: pa.Table) -> pa.Table:
    """Rows of a part by id; rows that repeat an id by text."""
    return table.take(pc.sort_indices(table, [("id", "ascending"), ("text", "ascending")])).combine_chunks()


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of integers, all first bytes before all second ones: small values then compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(raw: bytes, width: int) -> np.ndarray:
    planes = np.frombuffer(raw, np.uint8).reshape(width, -1)
    out = np.zeros((planes.shape[1], 8), np.uint8)
    out[:, :width] = planes.T
    return out.view("<u8").ravel()


def pack_places(places: np.ndarray) -> bytes:
    """Ascending indexes as steps."""
    return pack(np.diff(places, prepend=0), 5)


def unpack_places(raw: bytes) -> np.ndarray:
    return np.cumsum(unpack(raw, 5)).astype(np.int64)


def by_bucket(hashes: np.ndarray, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Indexes of the hashes of each bucket, ascending; a bucket is a range of the top bits."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    ends = np.cumsum(np.bincount(bucket, minlength=buckets))
    return [(i, order[a:b]) for i, (a, b) in enumerate(zip(np.append(0, ends[:-1]), ends)) if b > a]
