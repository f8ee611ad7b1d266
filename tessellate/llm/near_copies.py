"""Groups of near copies: texts linked by the similarity of their word runs.

Two small collections of keys, each made of a few minimum hashes, are combined
in pairs: every pair is the key of one hash table, so a handful of hashes
fills many tables. Texts that meet in a table belong to one family. Inside the
families all links are confirmed on the full sets, so a family, which may hold
texts that aren't alike, only bounds the search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.parts import by_bucket, n_parts, pack, unpack
from tessellate.llm.words import MULTIPLIER, mix, slices, window_hashes, words_of
from tessellate.operators.graph import connected_components
from tessellate.session import cut_lineage, ship_package

#: Minimum hashes in each half of a table key.
HASHES = 3
#: Largest accepted probability that two texts at the very threshold meet in no table.
MISSED = 1e-4
#: Distinct texts of a family that one task compares; larger families are dealt into blocks, compared two by two.
BLOCK_TEXTS = 4000


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of every ``width`` words; of all words if there are fewer; none without words."""
    words = words_of(texts, lower=True)
    hashes = words.hashes()
    long = window_hashes(hashes, width)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        sets.append(np.unique(long[a : b - width + 1]) if b - a >= width else window_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def half_keys(sets: list[np.ndarray], n: int) -> np.ndarray:
    """Two collections of ``n`` keys for each non-empty set, each key of ``HASHES`` minimum hashes."""
    flat, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    factors = mix(np.arange(1, 2 * n * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.zeros((len(sets), 2 * n), np.uint64)
    for i, factor in enumerate(factors):
        keys[:, i // HASHES] = mix(keys[:, i // HASHES] * MULTIPLIER + np.minimum.reduceat(flat * factor, begins))
    return keys


def met(keys: np.ndarray, items: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join the items 0 to n - 1 that hold equal keys, directly or through others; ``items[i]`` holds ``keys[i]``.

    Returns the distinct keys, ascending, the first item of each key's group, and that of each item's group.
    """
    distinct, at = np.unique(keys, return_inverse=True)
    first = np.arange(n)
    while True:
        low = np.full(len(distinct), n)
        np.minimum.at(low, at, first[items])
        now = first.copy()
        np.minimum.at(now, items, low[at])
        now = now[now]
        if np.array_equal(now, first):
            return distinct, low, first
        first = now


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group; sets are linked if 100 x intersection >= percent x union.

    Groups grow from a set to all open sets that it links to, and on from
    those. The set whose members are commonest goes first: in a group of
    copies of one text it takes nearly all at once.
    """
    group = np.full(len(sets), -1)
    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    size = np.array(list(map(len, sets)))
    ends = np.cumsum(size)
    own = [flat[b - n : b] for b, n in zip(ends, size)]
    common = np.array([counts[s].mean() for s in own])
    marked = np.zeros(len(counts), bool)
    open_sets, members = np.arange(len(sets)), flat
    for seed in np.argsort(-common, kind="stable"):
        if group[seed] >= 0:
            continue
        group[seed], pending = seed, [seed]
        while pending and len(open_sets):
            now = pending.pop()
            still = group[open_sets] < 0
            if still.sum() < 0.7 * len(still):
                members, open_sets = members[np.repeat(still, size[open_sets])], open_sets[still]
                if not len(open_sets):
                    break
            marked[own[now]] = True
            shared = np.add.reduceat(marked[members], np.cumsum(size[open_sets]) - size[open_sets], dtype=np.int64)
            marked[own[now]] = False
            near = open_sets[(100 * shared >= percent * (size[open_sets] + size[now] - shared)) & (group[open_sets] < 0)]
            group[near] = seed
            pending += near.tolist()
    return group


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group all texts linked, directly or through others, by similar word runs.

    A text's set holds its distinct runs of ``width`` words, A-Z in lower
    case (a shorter text is one run); two texts are linked if the
    intersection of their sets is at least ``percent`` hundredths of the
    union. Returns, for every row with an id (an integer), ``id_column``,
    ``n_shingles``, the size of its set, and ``component_id``, the smallest id
    of its group. Null and empty texts have an empty set and link to nothing.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id IS NOT NULL")
    tables, buckets = math.ceil(math.log(MISSED / 2) / math.log(1 - (percent / 100) ** HASHES)), 2 * n_parts(docs)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                sets = shingle_sets(texts, width)
                full = [s for s in sets if len(s)]
                keys = iter(half_keys(full, tables)) if full else iter(())
                # Sums of two hashes of all members tell sets apart whatever their order.
                digests = [(int(s.sum()), int(mix(s).sum())) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(at, len(texts)),
                        pa.array(list(map(len, sets)), pa.int64()),
                        pa.array([b"".join(x.to_bytes(8, "little") for x in d) if len(s) else None for d, s in zip(digests, sets)], pa.binary()),
                        pa.array([next(keys).tobytes() if len(s) else None for s in sets], pa.binary()),
                    ],
                    ["id", "n_shingles", "digest", "keys"],
                )

    sketches = cut_lineage(rows.mapInArrow(sketch, "id long, n_shingles long, digest binary, keys binary"))
    # Equal sets are one text from here on, under the smallest id.
    texts = sketches.filter("digest IS NOT NULL").groupBy("digest").agg(F.min(F.struct("id", "keys")).alias("first")).select("digest", "first.id", "first.keys")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.uint64).reshape(-1, 2, tables)
            # The first half alone chooses the bucket: like texts meet in no more buckets than they share first halves, however many there are.
            table = np.arange(tables, dtype=np.uint64)
            first_half = mix(halves[:, 0] * MULTIPLIER + table)[:, :, None] & np.uint64(0xFFFFFFFF00000000)
            pairs = first_half | mix(halves[:, 0, :, None] * MULTIPLIER + halves[:, 1, None, :] + table[:, None]) & np.uint64(0xFFFFFFFF)
            # Texts that meet here send each key once, under the first of them; a key of its own ties every other text to that one.
            ids, n = np.asarray(batch["id"]), batch.num_rows
            keys, holder, first = met(pairs.ravel(), np.repeat(np.arange(n), tables * tables), n)
            tied = np.flatnonzero(first != np.arange(n))
            own = mix(ids[tied].astype(np.uint64))
            keys, ids = np.concatenate([keys, own, own]), np.concatenate([ids[holder], ids[tied], ids[first[tied]]])
            of = by_bucket(keys, buckets)
            columns = [b for b, _ in of], [pack(keys[i], 6) for _, i in of], [pack(np.diff(ids[i], prepend=0), 8) for _, i in of]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.binary()))], ["bucket", "hashes", "ids"])

    def meet(table: pa.Table) -> pa.Table:
        keys = np.concatenate([unpack(raw, 6) for raw in table["hashes"].to_pylist()])
        ids = np.concatenate([np.cumsum(unpack(raw, 8).view(np.int64)) for raw in table["ids"].to_pylist()])
        ids, items = np.unique(ids, return_inverse=True)
        first = met(keys, items, len(ids))[2]
        tied = np.flatnonzero(first != np.arange(len(ids)))
        return pa.table([pa.array(ids[first[tied]], pa.int64()), pa.array(ids[tied], pa.int64())], ["first", "other"])

    filled = texts.select("id", "keys").mapInArrow(fill, "bucket int, hashes binary, ids binary")
    families = connected_components(filled.groupBy("bucket").applyInArrow(meet, "first long, other long"), "first", "other")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    placed = families.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(F.least("block", b).alias("a"), F.greatest("block", b).alias("b")))
    tasks = placed.select(F.col("node").alias("id"), "component", F.explode(others).alias("pair"))
    tasks = tasks.select("id", F.xxhash64("component", "pair").alias("family")).withColumn("task", F.pmod("family", F.lit(buckets)))

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, sets = np.asarray(table["id"]), [s for _, part in slices(table["text"].combine_chunks()) for s in shingle_sets(part, width)]
        begins = np.flatnonzero(np.diff(np.asarray(table["family"]), prepend=np.asarray(table["family"])[:1] - 1)).tolist()
        heads = np.concatenate([a + linked_groups(sets[a:b], percent) for a, b in zip(begins, [*begins[1:], len(ids)])])
        return pa.table([pa.array(ids[heads]), pa.array(ids)], ["first", "other"])

    links = rows.join(tasks, "id").groupBy("task").applyInArrow(confirm, "first long, other long")
    groups = connected_components(links, "first", "other")
    of_text = texts.select("digest", F.col("id").alias("node")).join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    joined = sketches.select("id", "n_shingles", "digest").join(of_text, "digest", "left")
    return joined.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all documents, by runs of three words and a similarity of 0.85; the first of each group is kept."""
    groups = near_copy_groups(spark.read.parquet(f"{base_dir}/documents.parquet"), width=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
