"""Groups of vectors that point in nearly the same direction.

Every pass draws new random hashes, puts the vectors in the order of these
hashes, one after the other, and compares each with a bounded window of
neighbours. Vectors that meet in any pass belong to one family. The passes
compare rounded vectors and lean towards too large families; inside them all
links are then confirmed and counted on the full vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.parts import n_parts
from tessellate.llm.vectors import is_finite, matrix
from tessellate.operators.graph import connected_components
from tessellate.session import cut_lineage, ship_package

#: A hash is the random direction, out of this many and their opposites, that lies nearest to a vector.
DIRECTIONS = 64
#: Vectors that link at a cosine of 0.93 share a hash about as often as (2 x DIRECTIONS) ** -SHARED (measured: 0.53).
SHARED = 0.13
#: Vectors of a family that are compared all with all; a larger one is split around its centre.
BLOCK = 1000
#: Room for rounding when a bound is compared.
ROUNDING = 1e-9


def units(vectors: pa.Array) -> np.ndarray:
    """Rows of length one."""
    rows = matrix(vectors)
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def first_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that a chain of links leads to."""
    first = np.arange(len(links))
    while True:
        now = np.minimum(first, np.where(links, first, len(first)).min(axis=1, initial=len(first)))
        now = now[now]
        if np.array_equal(now, first):
            return first
        first = now


def sorted_keys(rows: np.ndarray, passes: int, digits: int) -> np.ndarray:
    """A sort key per pass: ``digits`` random hashes in a row, the first one most significant."""
    rng, keys = np.random.default_rng(rows.shape[1]), np.zeros((passes, len(rows)), np.int64)
    for key in keys:
        for _ in range(digits):
            along = rows @ rng.standard_normal((rows.shape[1], DIRECTIONS)).astype(np.float32)
            nearest = np.abs(along).argmax(1)
            key *= 2 * DIRECTIONS
            key += 2 * nearest + (along[np.arange(len(rows)), nearest] > 0)
    return keys


def near_vector_groups(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label", cosine: float = 0.93, window: int = 256, missed: float = 0.001
) -> DataFrame:
    """Group all vectors linked, directly or through others, by a cosine of at least ``cosine``.

    Only vectors with equal labels and as many components are compared. Null
    and zero vectors, null labels and vectors with a null or non-finite
    component link to nothing. The number of passes grows with the table so
    that a pair at the very threshold stays unmet with a probability of about
    ``missed``. Returns, for every row with an id (an integer), ``id_column``,
    ``n_links``, the number of other vectors it links to, and
    ``component_id``, the smallest id of its group. Rows that repeat an id
    count as other vectors and share one result.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).alias("label")).filter("id IS NOT NULL")
    usable = rows.filter(F.col("label").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)).select("id", F.xxhash64("label", F.size("vector")).alias("kind"), "vector")
    n = max(usable.count(), 2)
    digits = math.ceil(math.log(n, 2 * DIRECTIONS)) + 1
    passes = math.ceil(math.log(missed) / math.log(1 - min(0.9, (n / window) ** -SHARED)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact = units(batch["vector"])
            step = np.abs(exact).max(axis=1, keepdims=True, initial=0) / 127
            rounded = np.rint(exact / step).astype(np.int8)
            error = np.linalg.norm(exact - rounded * step, axis=1)
            size = np.asarray(batch["vector"].value_lengths())
            keys = np.zeros((passes, len(size)), np.int64)
            for width in np.unique(size):
                keys[:, size == width] = sorted_keys(exact[size == width, :width].astype(np.float32), passes, digits)
            raw = pa.array([row.tobytes() for row in rounded], pa.binary())
            for i, key in enumerate(keys):
                columns = [pa.array(np.full(len(size), i, np.int32)), batch["kind"], pa.array(key), batch["id"], pa.array(step[:, 0]), pa.array(error), raw]
                yield pa.RecordBatch.from_arrays(columns, ["pass", "kind", "key", "id", "step", "error", "rounded"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for at in range(0, batch.num_rows, window):
                now = pa.Table.from_batches([batch.slice(at, window)])
                near = pa.concat_tables([before, now]).combine_chunks() if before else now
                before = near.slice(max(0, near.num_rows - window))
                raw = near["rounded"].to_pylist()
                width = max(map(len, raw))
                directions = np.frombuffer(b"".join(r.ljust(width, b"\0") for r in raw), np.int8).reshape(-1, width) * np.asarray(near["step"], dtype=np.float32)[:, None]
                error, kind = np.asarray(near["error"]), np.asarray(near["kind"]) + np.asarray(near["pass"])
                # Rounding moves a cosine by no more than both errors and their product.
                unsure = error[:, None] + error + error[:, None] * error + 1e-5
                first = first_linked((directions @ directions.T >= cosine - unsure) & (kind[:, None] == kind))
                tied, ids = np.flatnonzero(first != np.arange(len(first))), np.asarray(near["id"])
                yield pa.RecordBatch.from_arrays([pa.array(ids[first[tied]]), pa.array(ids[tied])], ["first", "other"])

    order = ["pass", "kind", "key", "id"]
    sketches = usable.mapInArrow(sketch, "pass int, kind long, key long, id long, step double, error double, rounded binary")
    met = sketches.repartitionByRange(n_parts(vectors), *order).sortWithinPartitions(*order).mapInArrow(compare, "first long, other long")
    families = connected_components(cut_lineage(met.distinct()), "first", "other").select(F.col("node").alias("id"), F.col("component").alias("family"))
    sizes = families.groupBy("family").agg(F.count("*").alias("size"))
    members = usable.select("id", "vector").join(families.join(sizes, "family"), "id")

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, family, links, first = np.asarray(table["id"]), np.asarray(table["family"]), [], []
        for part in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(family)) + 1):
            directions = units(table["vector"].combine_chunks().slice(part[0], len(part)))
            linked = directions @ directions.T >= cosine
            np.fill_diagonal(linked, False)
            links.append(linked.sum(1))
            first.append(ids[part[first_linked(linked)]])
        return pa.table([pa.array(ids), pa.array(np.concatenate(links)), pa.array(np.concatenate(first))], ["id", "n_links", "component"])

    result = "id long, n_links long, component long"
    task = F.pmod(F.xxhash64("family"), F.lit(n_parts(vectors)))
    small = members.filter(F.col("size") <= BLOCK).select("id", "vector", "family", task.alias("task")).groupBy("task").applyInArrow(confirm, result)
    large = around_centres(members.filter(F.col("size") > BLOCK).select("id", "vector", "family", "size"), cosine)
    found = small.union(large).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    return rows.select("id").join(found, "id", "left").select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))


def around_centres(members: DataFrame, cosine: float) -> DataFrame:
    """``id``, ``n_links`` and ``component`` for the vectors of large families (``id``, ``vector``, ``family``, ``size``).

    Vectors within half the linking angle of their family's centre all link to
    each other, so they are counted, not compared. The others are compared
    with the whole family, in blocks.
    """
    half = math.cos(math.acos(cosine) / 2) + ROUNDING

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            families, at = np.unique(np.asarray(batch["family"]), return_inverse=True)
            rows = units(batch["vector"])
            total = np.zeros((len(families), rows.shape[1]))
            np.add.at(total, at, rows)
            yield pa.RecordBatch.from_arrays([pa.array(families), pa.array(total.tolist(), pa.list_(pa.float64()))], ["family", "total"])

    def centre(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table([pa.array([key[0].as_py()]), pa.array([matrix(table["total"].combine_chunks()).sum(0).tolist()], pa.list_(pa.float64()))], ["family", "centre"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector, middle = matrix(batch["vector"]), matrix(batch["centre"])
            width = max(vector.shape[1], middle.shape[1])
            vector, middle = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vector, middle))
            along = (vector * middle).sum(1) / np.linalg.norm(vector, axis=1) / np.maximum(np.linalg.norm(middle, axis=1), ROUNDING)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("id", "vector", "family", "size")), pa.array(along >= half)], ["id", "vector", "family", "size", "core"])

    centres = members.select("family", "vector").mapInArrow(add, "family long, total array<double>").groupBy("family").applyInArrow(centre, "family long, centre array<double>")
    placed = cut_lineage(members.join(centres, "family").select("id", "vector", "family", "size", "centre").mapInArrow(place, "id long, vector array<double>, family long, size long, core boolean"))
    about = placed.groupBy("family").agg(F.count_if("core").alias("n_core"), F.min(F.when(F.col("core"), F.col("id"))).alias("first_core"), F.count_if(~F.col("core")).alias("n_outer"))
    blocked = placed.join(about.filter("n_outer > 0"), "family")
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("id"), blocks(count)).cast("int")
    all_rows = blocked.withColumn("outer", every("n_outer")).select("family", "outer", own("size").alias("inner"), "id", "vector", "core", F.lit(False).alias("asks"))
    outer_rows = blocked.filter(~F.col("core")).withColumn("inner", every("size")).select("family", own("n_outer").alias("outer"), "inner", "id", "vector", "core", F.lit(True).alias("asks"))

    def against(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        asks, core, ids, directions = np.asarray(table["asks"]), np.asarray(table["core"]), np.asarray(table["id"]), units(table["vector"].combine_chunks())
        linked = (directions[asks] @ directions[~asks].T >= cosine) & (ids[asks][:, None] != ids[~asks])
        # The outer vectors count all their links; the inner ones add theirs to the outer ones.
        n_links = np.concatenate([linked.sum(1), np.where(core[~asks], linked.sum(0), 0)])
        whole = np.zeros((len(ids), len(ids)), bool)
        whole[: asks.sum(), asks.sum() :] = linked
        both = np.concatenate([ids[asks], ids[~asks]])
        return pa.table([pa.array(both), pa.array(n_links), pa.array(both[first_linked(whole | whole.T)])], ["id", "n_links", "first"])

    compared = cut_lineage(all_rows.union(outer_rows).groupBy("family", "outer", "inner").applyInArrow(against, "id long, n_links long, first long"))
    core = placed.filter("core").join(about, "family").select("id", (F.col("n_core") - 1).alias("n_links"), F.col("first_core").alias("first"))
    links = core.union(compared)
    groups = connected_components(links.select("id", "first"), "id", "first").select(F.col("node").alias("id"), "component")
    return links.groupBy("id").agg(F.sum("n_links").alias("n_links")).join(groups, "id").select("id", "n_links", "component")


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near duplicates among all embeddings with equal labels; the first of each group is kept."""
    return near_vector_groups(spark.read.parquet(f"{base_dir}/embeddings.parquet")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
