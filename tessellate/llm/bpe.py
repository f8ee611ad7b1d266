"""Byte-pair encoding and decoding of whole texts.

The merges run in batches: the symbols of many distinct words lie in one flat
array, a binary search over the sorted pair keys finds the rank of every
neighbouring pair, and each round applies the lowest-ranked merge of every
word at once. Words repeat, so each worker remembers those that it has seen.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.words import slices
from tessellate.session import ship_package

#: Distinct words that a worker remembers before it starts afresh; only speed depends on it.
REMEMBERED_WORDS = 500_000
NO_RANK = np.iinfo(np.int64).max
_ASCII_SEPARATORS = re.compile("[\x1c-\x1f]")


class Tokenizer:
    """Vocabulary and merge table of a word-level BPE file in the ``tokenizers`` JSON format.

    Handles files that normalise with NFC, white space and lower case, cut
    words with one regular expression, map bytes to printable characters and
    mark the last symbol of a word with a suffix.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.special = added
        self.tokens = [""] * (max([*vocab.values(), *added.values()]) + 1)
        for token, number in [*vocab.items(), *added.items()]:
            self.tokens[number] = token
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + suffix] for c in letters], np.int64)
        pairs = [(vocab[a], vocab[b], rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])]
        pairs.sort()
        left, right, self.ranks, self.merged = np.array(pairs, np.int64).reshape(-1, 4).T
        self.keys = left << 32 | right

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to words given as one flat array; returns the flat result and its lengths."""
        word = np.repeat(np.arange(len(lengths)), lengths)
        done_words, done_symbols = [], []
        while len(symbols):
            pair = symbols << 32
            pair[:-1] |= symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            rank = np.where(self.keys[at] == pair, self.ranks[at], NO_RANK)
            begins = np.flatnonzero(np.diff(word, prepend=-1))
            rank[begins[1:] - 1] = NO_RANK
            rank[-1] = NO_RANK
            lowest = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
            over = lowest == NO_RANK
            done_words.append(word[over])
            done_symbols.append(symbols[over])
            hits = np.flatnonzero((rank == lowest) & ~over)
            # In a run such as "a a a" the pairs overlap: every second one is merged, from the left.
            run = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, np.arange(len(hits)), 0))
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = ~over
            keep[hits + 1] = False
            symbols, word = symbols[keep], word[keep]
        if not done_words:
            return np.zeros(0, np.int64), np.zeros(len(lengths), np.int64)
        word, symbols = np.concatenate(done_words), np.concatenate(done_symbols)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word without white space, as little-endian unsigned 32-bit integers."""
        cut = regex.compile(self.pattern).findall
        pieces, per_word = [], np.zeros(len(words) + 1, np.int64)
        for i, word in enumerate(words):
            # Lower case is taken letter by letter, so a final sigma is like any other.
            plain = word.lower() if word.isascii() else unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()
            found = [plain] if plain.isalpha() and plain.isascii() else cut(plain)
            pieces += [x.encode() for x in found]
            per_word[i + 1] = len(found)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        ids, counts = self.merge(symbols, lengths)
        bounds = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(per_word)]
        packed = ids.astype("<u4").tobytes()
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield packed[4 * a : 4 * b]


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def words_in(text: str) -> list[str]:
    """Split at white space. ``str.split`` also cuts at four ASCII separators, which belong to words here."""
    return re.findall(r"(?:\S|[\x1c-\x1f])+", text) if _ASCII_SEPARATORS.search(text) else text.split()


_remembered: dict[str, bytes] = {}
_owner: list[object] = [None]


def encode_texts(tokenizer: Tokenizer, texts: list[str | None]) -> list[bytes]:
    """Ids of whole texts; a null counts as an empty text."""
    if _owner[0] is not tokenizer or len(_remembered) > REMEMBERED_WORDS:
        _remembered.clear()
        _owner[0] = tokenizer
    special = re.compile("(" + "|".join(map(re.escape, tokenizer.special)) + ")") if tokenizer.special else None
    split: list[list[str]] = []
    for text in texts:
        text = text or ""
        if special and "<|" in text and special.search(text):
            parts = special.split(text)
            # A leading space, which no word has, marks a special token.
            split.append([w for i, part in enumerate(parts) for w in ([" " + part] if i % 2 else words_in(part))])
        else:
            split.append(words_in(text))
    new = [w for w in set().union(*split) if w not in _remembered]
    plain = [w for w in new if not w.startswith(" ")]
    _remembered.update(zip(plain, tokenizer.encode_words(plain)))
    for word in new:
        if word.startswith(" "):
            _remembered[word] = np.array([tokenizer.special[word[1:]]], "<u4").tobytes()
    return [b"".join(map(_remembered.__getitem__, words)) for words in split]


def load(spark: SparkSession, tokenizer: str | None):
    """Read the tokenizer on the driver and send it, a table of fixed size, to the executors."""
    ship_package(spark)
    return spark.sparkContext.broadcast(Tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def encode(docs: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns ``id_column`` and ``ids``, the ids as consecutive little-endian
    unsigned 32-bit integers. A null text is an empty text and has no ids.
    Repeated rows each give a row; other columns are left out.
    ``tokenizer`` is a file path; the default is the word-level vocabulary in
    the folder that ``TOKENIZER_DIR`` names.
    """
    table = load(docs.sparkSession, tokenizer)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch["text"]):
                ids = encode_texts(table.value, texts.to_pylist())
                yield pa.RecordBatch.from_arrays([batch["id"].slice(at, len(texts)), pa.array(ids, pa.binary())], ["id", "ids"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded``: the tokens of ``ids`` joined by single spaces, special tokens included.

    Expects the columns of :func:`encode`. No ids, or null, give an empty text.
    """
    table = load(encoded.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = table.value.tokens
        for batch in batches:
            for at, ids in slices(batch["ids"]):
                texts = [" ".join(map(names.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in ids.to_pylist()]
                part = batch.slice(at, len(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded string")


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the number of tokens and digests of both."""
    both = decode(encode(spark.read.parquet(f"{base_dir}/documents.parquet")))
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
