"""Secrets in texts, also inside encoded pieces.

A text is scanned for credentials as it stands. Pieces that are percent
encoded, hold Unicode escapes, or are base64 (of text or of compressed text)
are decoded into further layers, which are scanned and unwrapped in the same
way until nothing new appears. What is found in a layer is reported where it,
or the encoded piece that holds it, stands in the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.texts import Span, map_texts, span_list

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: Base64 may be wrapped: runs that only a line break and an indent part are one block.
BLOCK = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\x20\t]*[A-Za-z0-9+/_-]+)*={0,2}")
BLOCK_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
CONTROL = re.compile(rb"[\x00-\x08\x0e-\x1f\x7f]")
PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
ASSIGN_WORDS = ("passw", "secret", "token", "api")
#: Compressed text is unpacked in parts of this size, each scanned with the end of the one before.
INFLATE_CHARS, OVERLAP_CHARS = 1 << 24, 1 << 12

Locate = Callable[[int, int], tuple[int, int]]


def plain_secrets(text: str, runs: list[re.Match]) -> Iterator[Span]:
    """Credentials in a text as it stands. ``runs`` are its matches of ``LONG_RUN``."""
    small = text.lower()
    if any(word in small for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in ACCESS.finditer(text):
            if m.end() - m.start() >= 18:
                yield "access", m.start(), m.end()
    for run in runs:
        for m in HEX.finditer(run[0]):
            yield "hex", run.start() + m.start(), run.start() + m.end()


def unescaped(text: str, escape: re.Pattern, value: Callable[[str], str]) -> tuple[str, Locate]:
    """The text with every match of ``escape`` decoded, and where its characters come from."""
    parts, begins, sources, at, size = [], [], [], 0, 0
    for m in escape.finditer(text):
        for piece, source in ((text[at : m.start()], (at, None)), (value(m[0]), (m.start(), m.end()))):
            parts.append(piece)
            begins.append(size)
            sources.append(source)
            size += len(piece)
        at = m.end()
    parts.append(text[at:])
    begins.append(size)
    sources.append((at, None))

    def locate(start: int, end: int) -> tuple[int, int]:
        i, j = bisect_right(begins, start) - 1, bisect_right(begins, end - 1) - 1
        first = sources[i][0] + (start - begins[i] if sources[i][1] is None else 0)
        return first, sources[j][0] + end - begins[j] if sources[j][1] is None else sources[j][1]

    return "".join(parts), locate


def from_escapes(run: str) -> str:
    return bytes.fromhex(run.replace("\\u", "")).decode("utf-16-be", "replace")


def unpacked(raw: memoryview) -> Iterator[str]:
    """Compressed text in parts; none if ``raw`` doesn't begin like gzip or zlib data."""
    if raw[:2] != b"\x1f\x8b" and (raw[:1] != b"\x78" or int.from_bytes(raw[:2], "big") % 31):
        return
    engine, before, rest = zlib.decompressobj(47), "", raw
    try:
        while rest and not engine.eof:
            part = engine.decompress(rest, INFLATE_CHARS).decode("utf-8", "replace")
            rest = engine.unconsumed_tail
            yield before + part
            before = part[-OVERLAP_CHARS:]
    except zlib.error:
        pass  # plain text may begin like compressed text


def from_base64(block: re.Match) -> Iterator[tuple[str, int, int]]:
    """Texts, plain or compressed, behind a match of ``BLOCK``, and where the base64 of each begins and ends.

    Base64 may begin with any line, or after a path or name that is glued to
    it, and plain text may end with any line. Each of the four ways to cut the
    block into groups of four is decoded once, and its bytes are read once,
    however many places there are to begin.
    """
    lines = [m.span() for m in BLOCK_LINE.finditer(block.string, *block.span())]
    body = "".join(block.string[a:b] for a, b in lines)
    ends = list(accumulate(b - a for a, b in lines))
    begins = sorted({0, *ends, *(m.end() for m in re.finditer("[/_-]", body))})
    body = body.replace("-", "+").replace("_", "/")
    for turn in range(4):
        places = [p for p in begins if p % 4 == turn and len(body) - p >= 16]
        if not places:
            continue
        groups = body[turn : len(body) - ((len(body) - turn) % 4 == 1)]
        raw = base64.b64decode(groups + "=" * (-len(groups) % 4))
        view, control, read = memoryview(raw), -1, 0
        for place in places:
            at, line = (place - turn) // 4 * 3, bisect_right(ends, place)
            start = lines[line][1] - ends[line] + place
            yield from ((text, start, block.end()) for text in unpacked(view[at:]))
            if at < read:
                continue  # part of a text that another place begins
            if control < at:
                found = CONTROL.search(raw, at)
                control = found.start() if found else len(raw)
            try:
                str(view[at:control], "utf-8")
                read = control
            except UnicodeDecodeError as error:
                read = at + error.start
            last = bisect_right(ends, place + (4 * (read - at) + 3) // 3) - 1
            if last >= line and ends[last] - place >= 16:
                text = str(view[at : at + (ends[last] - place) * 3 // 4], "utf-8", "ignore")
                yield text, start, block.end() if last == len(lines) - 1 else lines[last][1]


def layers(text: str) -> Iterator[tuple[str, Locate]]:
    """Texts that are encoded in this one, a part at a time, and where their characters come from."""
    if "%" in text and PERCENT.search(text):
        yield unescaped(text, PERCENT, unquote)
    if "\\u" in text and UNICODE.search(text):
        yield unescaped(text, UNICODE, from_escapes)
    for block in BLOCK.finditer(text):
        yield from ((decoded, lambda start, end, piece=(a, b): piece) for decoded, a, b in from_base64(block))


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Secrets of the text as it stands, and all secrets with those of its encoded layers.

    A layer is dropped once it is read, only what it holds is remembered: a
    layer that occurs again is reported at each of its places, and one inside
    itself isn't opened again.
    """
    own = lambda layer: set(plain_secrets(layer, list(LONG_RUN.finditer(layer))))
    key = lambda layer: (hash(layer), len(layer))
    base = own(text)
    held = {key(text): set(base)}
    # The open layers from the outermost in, each with what is still to be unwrapped in it and its place in the one before.
    opened: list[tuple[tuple[int, int], Iterator[tuple[str, Locate]], Locate]] = [(key(text), layers(text), lambda start, end: (start, end))]
    inside = {key(text)}
    while opened:
        outer, inner, within = opened[-1]
        decoded, place = next(inner, (None, within))
        if decoded is None:
            opened.pop()
            inside.discard(outer)
            if opened:
                held[opened[-1][0]] |= {(kind, *within(start, end)) for kind, start, end in held[outer]}
        elif decoded and key(decoded) not in inside:
            found = key(decoded)
            if found in held:
                held[outer] |= {(kind, *place(start, end)) for kind, start, end in held[found]}
            else:
                held[found] = own(decoded)
                inside.add(found)
                opened.append((found, layers(decoded), place))
    return sorted(base), sorted(held[key(text)])


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets of every whole text, one row per row of ``docs``.

    Returns ``id_column``, ``plain`` and ``spans``: comma-joined
    ``kind:start:end`` in characters, end exclusive, of the text as it stands
    and with the decoded layers, and the number of plain ones of each kind
    (``n_assign``, ``n_access``, ``n_hex``). Null and empty texts have none.
    """

    def run(texts: list[str]) -> list[list]:
        both = [find_secrets(text) for text in texts]
        counts = [[sum(kind == k for k, _, _ in plain) for plain, _ in both] for kind in KINDS]
        return [[span_list(plain, KINDS) for plain, _ in both], [span_list(found, KINDS) for _, found in both], *counts]

    return map_texts(docs, run, "plain string, spans string, n_assign long, n_access long, n_hex long", id_column, text_column)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the plain ones, and all spans."""
    found = scan(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans")
