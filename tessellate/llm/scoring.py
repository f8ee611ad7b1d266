"""Probability of whole texts under models of the corpus they come from.

Word counts over all training texts give the probability of a text with its
words in any order. A recurrent model, trained on the same texts, gives that of
its words in their order: it tells common words apart, and the corpus counts
tell all others apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.parts import by_bucket, in_order, in_parts, n_parts, pack, unpack
from tessellate.llm.recurrent import RecurrentModel
from tessellate.llm.words import mix, words_of
from tessellate.session import cut_lineage

#: Stands for the end of a text, which counts as a word.
END = mix(np.array([0x656E64], np.uint64))[0]
REPLIES = "part int, bucket int, counts binary, n_all long, n_distinct long, common binary"
#: Weights are averaged in so many pieces, each in a task of its own.
PIECES = 16


def tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text and its end, and where each text begins among them."""
    words = words_of(texts, lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def train(texts: DataFrame, model: RecurrentModel, n_words: int, rounds: int = 4, task_words: int = 2_000_000) -> RecurrentModel:
    """Train on every word of ``texts`` (with their ``part``), ``n_words`` in all, in tasks of about ``task_words`` words.

    In each round all tasks start from the same model and learn from their
    next stretch; the mean of their models, weighted by words, starts the
    next round.
    """
    kind, end = np.min_scalar_type(len(model.vocabulary)), model.numbers(np.array([END]))[0]

    def encode(table: pa.Table) -> pa.Table:
        numbers = model.numbers(tokens(in_order(table)["text"])[0])
        return pa.table([table["part"][:1], pa.array([numbers.astype(kind).tobytes()], pa.binary())], ["part", "words"])

    def average(table: pa.Table) -> pa.Table:
        table = table.sort_by("task")
        mean = np.average([np.frombuffer(raw, np.float32) for raw in table["weights"].to_pylist()], 0, np.asarray(table["n"]))
        return pa.table([table["piece"][:1], pa.array([mean.astype(np.float32).tobytes()], pa.binary())], ["piece", "weights"])

    encoded = cut_lineage(texts.groupBy("part").applyInArrow(encode, "part int, words binary"))
    streams = encoded.select("words").coalesce(max(-(-n_words // task_words), 1))
    for i in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], model: RecurrentModel = model, i: int = i) -> Iterator[pa.RecordBatch]:
            numbers = (np.frombuffer(raw.as_py(), kind) for batch in batches for raw in batch["words"])
            stretch = np.concatenate([np.zeros(0, np.int64), *(n[len(n) * i // rounds : len(n) * (i + 1) // rounds].astype(np.int64) for n in numbers)])
            if len(stretch):
                pieces = [w.tobytes() for w in np.array_split(model.train(stretch, end).flat(), PIECES)]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_pydict({"piece": pa.array(range(PIECES), pa.int32()), "task": [task] * PIECES, "n": [len(stretch)] * PIECES, "weights": pieces})

        learned = streams.mapInArrow(learn, "piece int, task long, n long, weights binary")
        rows = learned.groupBy("piece").applyInArrow(average, "piece int, weights binary").collect()
        if rows:
            model = model.with_flat(np.concatenate([np.frombuffer(r.weights, np.float32) for r in sorted(rows)]))
    return model


def text_probabilities(docs: DataFrame, training: Column | None = None, id_column: str = "doc_id", text_column: str = "text", vocabulary: int = 2000) -> DataFrame:
    """Log probability (base 10) of every whole text, one row per row that has an id (an integer).

    Counts and the recurrent model come from the whole texts of all rows where
    ``training`` holds (default: all). The model tells their ``vocabulary``
    commonest words apart, and counts tell the others apart. Words are in lower case (A-Z), and
    the end of a text counts as one, so null and empty texts have a single
    token. Returns ``id_column``; ``n_tokens``; ``n_known``, tokens that
    training texts have; ``train_tokens``, tokens of all training texts;
    ``base_score`` from counts, with half a count added to each word and to
    all unseen ones together; and ``score`` of the recurrent model.
    """
    training = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    buckets = n_parts(docs)
    texts = in_parts(docs, id_column, text_column, training=training)

    def count(table: pa.Table) -> pa.Table:
        hashes, first = tokens(table["text"])
        distinct, inverse = np.unique(hashes, return_inverse=True)
        counts = np.bincount(inverse, np.repeat(np.asarray(table["training"]), np.diff(first)), len(distinct)).astype(np.int64)
        rows = [(bucket, table["part"][0].as_py(), pack(distinct[of], 8), pack(counts[of], 6)) for bucket, of in by_bucket(distinct, buckets)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int32(), pa.binary(), pa.binary()))], ["bucket", "part", "hashes", "counts"])

    def total(table: pa.Table) -> pa.Table:
        hashes = [unpack(raw, 8) for raw in table["hashes"].to_pylist()]
        distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([unpack(raw, 6) for raw in table["counts"].to_pylist()])).astype(np.int64)
        common = np.lexsort((distinct, -counts, distinct != END))[:vocabulary]
        common = common[counts[common] > 0]
        sums = np.zeros((len(hashes), 2), np.int64)  # the bucket's own sums and commonest words stand in its first row
        sums[0] = counts.sum(), (counts > 0).sum()
        words = np.stack([distinct[common].view(np.int64), counts[common]], 1).tobytes()
        answers = np.split(counts[inverse], np.cumsum([len(h) for h in hashes])[:-1])
        return pa.table(
            [table["part"], table["bucket"], pa.array([pack(a, 6) for a in answers], pa.binary()), *map(pa.array, sums.T), pa.array([words, *[None] * (len(hashes) - 1)], pa.binary())],
            ["part", "bucket", "counts", "n_all", "n_distinct", "common"],
        )

    counted = texts.groupBy("part").applyInArrow(count, "bucket int, part int, hashes binary, counts binary")
    replies = cut_lineage(counted.groupBy("bucket").applyInArrow(total, REPLIES))
    n, v = (x or 0 for x in replies.agg(F.sum("n_all"), F.sum("n_distinct")).first())
    found = replies.select("common").filter("common IS NOT NULL").collect()
    common = np.frombuffer(b"".join(r.common for r in found), np.int64).reshape(-1, 2)
    hashes, uses = common[:, 0].view(np.uint64), common[:, 1]
    # The end of a text is always in the vocabulary.
    best = np.lexsort((hashes, -uses, hashes != END))[:vocabulary]
    best = best[np.argsort(hashes[best])]
    hashes, uses = (hashes[best], uses[best]) if n else (np.array([END]), np.array([0]))
    rare_n, rare_v = n - int(uses.sum()), v - int((uses > 0).sum())
    model = train(texts.filter("training"), RecurrentModel.new(hashes, uses), n)

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = in_order(table)
        hashes, first = tokens(table["text"])
        _, inverse = np.unique(hashes, return_inverse=True)
        counts = np.concatenate([unpack(raw, 6) for raw in answers.sort_by("bucket")["counts"].to_pylist()])[inverse]
        text = np.repeat(np.arange(len(table)), np.diff(first))
        numbers = model.numbers(hashes)
        shares = np.log10(counts + 0.5)
        base = np.bincount(text, shares, len(table)) - np.diff(first) * np.log10(n + 0.5 * (v + 1))
        # The class of all other words holds their counts, and half a count for unseen ones.
        inner = np.where(numbers == len(model.vocabulary), shares - np.log10(rare_n + 0.5 * (rare_v + 1)), 0)
        whole = model.text_scores(numbers, first, model.numbers(np.array([END]))[0]) / np.log(10) + np.bincount(text, inner, len(table))
        known = np.bincount(text, counts > 0, len(table)).astype(np.int64)
        return pa.table([table["id"], pa.array(np.diff(first)), pa.array(known), pa.array(base), pa.array(whole)], ["id", "n_tokens", "n_known", "base_score", "score"])

    scored = texts.groupBy("part").cogroup(replies.select("part", "bucket", "counts").groupBy("part")).applyInArrow(score, "id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents by models that a held-out fifth of them doesn't enter."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = text_probabilities(spark.read.parquet(f"{base_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
