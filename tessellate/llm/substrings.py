"""Removal of passages that occurred before, word for word, anywhere in the corpus.

Blocks of 10 words, side by side, are the anchors of each text. A repeated
passage of 20 words holds one whole block of the text that it repeats,
wherever the block begins, so looking up every run of 10 words among the
blocks finds all candidates. Around these hits alone, windows of 20 words are
compared; overlapping repeats join to passages of maximal length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.parts import by_bucket, in_order, in_parts, n_parts, pack, pack_places, unpack, unpack_places
from tessellate.llm.words import Words, window_hashes, words_of

ENTRIES = "bucket int, part int, hashes binary, places binary, anchors binary"
REPLIES = "part int, places binary"


def runs(words: Words, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of ``width`` words of one text begin, and their hashes."""
    out = window_hashes(hashes, width)
    text_end = np.repeat(words.first[1:], np.diff(words.first))[: len(out)]
    begins = np.flatnonzero(np.arange(len(out)) + width <= text_end)
    return begins, out[begins]


def entries(part: int, begins: np.ndarray, hashes: np.ndarray, buckets: int, bytes_kept: int, anchors: np.ndarray | None = None) -> pa.Table:
    """One row per bucket; the part's first place of each distinct hash."""
    distinct, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    anchored = np.zeros(len(distinct), np.uint8)
    if anchors is not None:
        anchored[inverse[anchors]] = 1
        anchored += 2 * (counts > 1).astype(np.uint8)
    order = np.argsort(first)
    rows = [
        (bucket, part, pack(distinct[order[of]], bytes_kept), pack_places(begins[first[order[of]]]), anchored[order[of]].tobytes())
        for bucket, of in by_bucket(distinct[order], buckets)
    ]
    columns = list(zip(*rows)) or [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ENTRIES.replace(",", "").split()[::2])


def reply(part: np.ndarray, places: np.ndarray) -> pa.Table:
    order = np.lexsort((places, part))
    part, places = part[order], places[order]
    begins = np.flatnonzero(np.diff(part, prepend=-1))
    rows = [pack_places(p) for p in np.split(places, begins[1:])] if len(part) else []
    return pa.table([pa.array(part[begins], pa.int32()), pa.array(rows, pa.binary())], ["part", "places"])


def gathered(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, parts, places and marks of all entries of a bucket."""
    rows = table.to_pylist()
    hashes = [unpack(r["hashes"], width) for r in rows]
    part = np.repeat([r["part"] for r in rows], [len(h) for h in hashes])
    return np.concatenate(hashes), part, np.concatenate([unpack_places(r["places"]) for r in rows]), np.frombuffer(b"".join(r["anchors"] for r in rows), np.uint8)


def shared_runs(table: pa.Table) -> pa.Table:
    """Places of runs that equal a block elsewhere."""
    hashes, part, places, marks = gathered(table, 3)
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    anchored = np.bincount(inverse, marks & 1)[inverse] > 0
    repeated = np.bincount(inverse, marks & 2)[inverse] > 0
    hit = anchored & (repeated | (counts[inverse] > 1))
    return reply(part[hit], places[hit])


def later_windows(table: pa.Table) -> pa.Table:
    """Places of windows that an earlier part has too."""
    hashes, part, places, _ = gathered(table, 8)
    _, inverse = np.unique(hashes, return_inverse=True)
    earliest = np.full(inverse.max() + 1 if len(inverse) else 0, np.iinfo(np.int64).max)
    np.minimum.at(earliest, inverse, part)
    hit = part > earliest[inverse]
    return reply(part[hit], places[hit])


def all_places(replies: pa.Table, begins: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each run has the hash of one that a reply names by its first place."""
    named = [unpack_places(raw) for raw in replies["places"].to_pylist()]
    at = np.searchsorted(begins, np.concatenate(named)) if named else np.zeros(0, np.int64)
    return np.isin(hashes, hashes[at])


def near_hits(words: Words, hashes: np.ndarray, replies: pa.Table, block: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that hold a shared run: the only ones that can repeat."""
    begins, short = runs(words, hashes, block)
    hit = np.zeros(len(hashes) + 1, np.int64)
    hit[begins[all_places(replies, begins, short)] + 1] = 1
    total = np.cumsum(np.append(hit, np.zeros(window, np.int64)))
    begins, long = runs(words, hashes, window)
    near = total[begins + window - block + 1] > total[begins]
    return begins[near], long[near]


def kept_texts(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))[keep]
    starts, ends = words.starts[keep], words.ends[keep]
    change = np.zeros(len(words.data) + 2, np.int8)
    change[starts] += 1
    change[ends] -= 1
    follows = np.append(text[1:] == text[:-1], False) if len(text) else np.zeros(0, bool)
    inside = np.cumsum(change, dtype=np.int8)[: len(words.data)].astype(bool)
    spaces = ends[follows]
    data = words.data.copy()
    data[spaces] = 32
    inside[spaces] = True
    sizes = np.bincount(text, ends - starts + follows, len(words.first) - 1).astype(np.int64)
    offsets = np.append(0, np.cumsum(sizes))
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[inside].tobytes())).cast(pa.string())


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 20) -> DataFrame:
    """Remove every word of each run of ``window`` words that also begins earlier.

    Earlier means in a text with a smaller id, or further forward in the same
    text; texts are compared as they came, not as they are left. Ids are
    integers; rows without one are left out, and rows that repeat an id count
    as separate texts. Returns ``id_column``, ``n_words``, ``n_removed`` and
    ``kept``, the other words joined by single spaces. Null and empty texts
    have no words.
    """
    block, buckets = window // 2, 2 * n_parts(docs)
    texts = in_parts(docs, id_column, text_column)

    def anchors(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        words = words_of(in_order(table)["text"])
        begins, hashes = runs(words, words.hashes(), block)
        in_text = begins - words.first[np.searchsorted(words.first, begins, "right") - 1]
        return entries(part, begins, hashes, buckets, 3, np.flatnonzero(in_text % block == 0))

    def windows(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows or not replies.num_rows:
            return entries(0, np.zeros(0, np.int64), np.zeros(0, np.uint64), buckets, 8)
        words = words_of(in_order(table)["text"])
        return entries(table["part"][0].as_py(), *near_hits(words, words.hashes(), replies, block, window), buckets, 8)

    def cut(table: pa.Table, both: pa.Table) -> pa.Table:
        table = in_order(table)
        words = words_of(table["text"])
        hits, later = (both.filter(pc.equal(both["round"], i)) for i in (1, 2))
        begins, hashes = near_hits(words, words.hashes(), hits, block, window) if hits.num_rows else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
        again = np.ones(len(begins), bool)
        again[np.unique(hashes, return_index=True)[1]] = False
        again |= all_places(later, begins, hashes)
        change = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(change, begins[again], 1)
        np.add.at(change, begins[again] + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        removed = np.append(0, np.cumsum(gone))[words.first]
        return pa.table([table["id"], pa.array(np.diff(words.first)), pa.array(np.diff(removed)), kept_texts(words, ~gone)], ["id", "n_words", "n_removed", "kept"])

    hits = texts.groupBy("part").applyInArrow(anchors, ENTRIES).groupBy("bucket").applyInArrow(shared_runs, REPLIES)
    of_part = texts.groupBy("part")
    later = of_part.cogroup(hits.groupBy("part")).applyInArrow(windows, ENTRIES).groupBy("bucket").applyInArrow(later_windows, REPLIES)
    both = hits.withColumn("round", F.lit(1)).union(later.withColumn("round", F.lit(2)))
    done = of_part.cogroup(both.groupBy("part")).applyInArrow(cut, "id long, n_words long, n_removed long, kept string")
    return done.withColumnRenamed("id", id_column)


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated passages from all documents; returns counts and a digest of what is kept."""
    kept = remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
