"""Text quality by compression.

Two zstandard dictionaries hold pieces of good and of bad texts. A text that
the good dictionary helps more than the bad one resembles the good texts. The
difference of the two compressed sizes, relative to their size, is turned
into a probability by a logistic curve fitted to labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.texts import map_texts, sample_rows
from tessellate.session import cut_lineage

#: Texts are compressed in blocks, so that a text's own repetition doesn't hide what the dictionaries add.
BLOCK_BYTES = 1000
DICTIONARY_BYTES = 65_536
PIECE_CHARS = 300
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of a few kilobytes and the weights of the calibration."""

    good: bytes
    bad: bytes
    mean: tuple[float, ...] = ()
    scale: tuple[float, ...] = ()
    weights: tuple[float, ...] = ()


@lru_cache(maxsize=8)
def compressor(content: bytes) -> zstandard.ZstdCompressor:
    if len(content) < 8:
        return zstandard.ZstdCompressor(level=LEVEL, write_checksum=False, write_content_size=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False)


def measures(model: QualityModel, texts: list[str]) -> np.ndarray:
    """Per text: relative difference of the compressed sizes, compressed share, log length."""
    good, bad = compressor(model.good).compress, compressor(model.bad).compress
    out = np.empty((len(texts), 3))
    for i, text in enumerate(texts):
        raw = text.encode()
        blocks = [raw[at : at + BLOCK_BYTES] for at in range(0, max(1, len(raw)), BLOCK_BYTES)]
        with_good, with_bad = (sum(len(compress(b)) for b in blocks) for compress in (good, bad))
        out[i] = (with_bad - with_good) / max(with_bad, with_good), with_good / max(1, len(raw)), np.log1p(len(raw))
    return out


def expand(model: QualityModel, values: np.ndarray) -> np.ndarray:
    """Standardised measures with their squares and products."""
    z = np.clip((values - np.array(model.mean)) / np.array(model.scale), -8, 8)
    pairs = [z[:, i] * z[:, j] for i in range(z.shape[1]) for j in range(i, z.shape[1])]
    return np.column_stack([np.ones(len(z)), z, *pairs])


def probabilities(model: QualityModel, values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(expand(model, values) @ np.array(model.weights), -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression by Newton steps; the ridge keeps separable labels finite."""
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        gradient = x.T @ (p - y) / len(y) + ridge * w
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(y) + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step / max(1.0, np.abs(step).max() / 2)
    return w


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most_rows: int = 6000) -> QualityModel:
    """Learn from at most ``most_rows`` labelled texts (label 1: good, 0: bad; others are left out).

    Half of them fill the dictionaries, with a piece from the middle of each
    text; the other half set the calibration. With one class only, or no
    rows, every text scores that class's share (0.5 without rows).
    """
    usable = labelled.filter(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull())
    rows = cut_lineage(sample_rows(usable.select(id_column, text_column, label_column), id_column, most_rows))
    for_dictionary = F.pmod(F.xxhash64(F.lit("dictionary"), id_column), F.lit(2)) == 0
    middle = F.greatest(F.lit(1), (F.length(text_column) - PIECE_CHARS) / 2).cast("int")
    pieces = rows.filter(for_dictionary).select(
        F.xxhash64(F.lit("order"), id_column).alias("at"), F.col(label_column).alias("label"), F.substring(text_column, middle, F.lit(PIECE_CHARS)).alias("piece")
    ).collect()
    content = {
        label: "".join(r.piece for r in sorted(pieces, key=lambda r: (r.at, r.piece)) if r.label == label).encode()[:DICTIONARY_BYTES] for label in (0, 1)
    }
    model = QualityModel(content[1], content[0])
    others = rows.filter(~for_dictionary)
    measured = map_texts(others, lambda texts: measures(model, texts).T, "difference double, share double, length double", id_column, text_column)
    found = measured.join(others.select(id_column, label_column), id_column).select("difference", "share", "length", label_column).collect()
    values = np.array([r[:3] for r in found], float).reshape(-1, 3)
    y = np.array([r[3] for r in found], float)
    if len(y) == 0:
        values, y = np.zeros((2, 3)), np.array([0.0, 1.0])
    model = QualityModel(content[1], content[0], tuple(values.mean(0)), tuple(np.maximum(values.std(0), 1e-6)))
    return QualityModel(model.good, model.bad, model.mean, model.scale, tuple(fit_logistic(expand(model, values), y)))


def score(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``score``, the probability (0 to 1) that a whole text is good. Null and empty texts are scored as empty."""
    return map_texts(docs, lambda texts: [probabilities(model, measures(model, texts))], "score double", id_column, text_column)


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.3) -> DataFrame:
    """Score all documents, learning from the labelled ones outside the held-out fifth of ids."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train = sample_rows(labels.filter(~held_out), "doc_id", 6000)
    model = fit(documents.join(F.broadcast(train), "doc_id"))
    scored = score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
