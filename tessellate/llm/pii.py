"""Personal data in texts: rules, and boosted trees over looser candidates.

Rules find mail and network addresses, payment cards and phone numbers whose
format holds in full. Generators also propose looser, overlapping spans. Trees
judge each by its format and the text around it. They learn from the whole
corpus, in which what the rules find is rewritten in looser formats.
Spans above a threshold, calibrated on texts that the trees haven't seen, are
added.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.boosting import Boosting, precise_threshold
from tessellate.llm.texts import Span, map_texts, span_list
from tessellate.llm.words import slices
from tessellate.session import cut_lineage, ship_package

KINDS = ("email", "ip", "card", "phone")
DIGIT = re.compile("[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match can begin only at the first digit of a run, which keeps long runs of digits cheap.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Looser spans: numbers with any usual separators, and words around an at sign, spelt out or not.
LOOSE_NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20()./-]{0,3}[0-9])+")
LOOSE_MAIL = re.compile(r"[\w.%+-]{1,64}(?:@|\x20?[\[(]at[\])]\x20?)[\w-]+(?:\.[\w-]+)+")
DATE = re.compile(r"(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?![0-9])")
MAIL_SIGNS = ("@", "[at]", "(at)")
CONTEXT = re.compile(r"(mail|contact|tel|phone|call|fax|mobile|card|visa|account|server|host|address|ip)\W*\Z", re.IGNORECASE)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def mails(text: str) -> Iterator[Span]:
    """Found from each at sign outwards: a pattern tried at every letter takes quadratic time on long words."""
    end = 0
    at = text.find("@")
    while at >= 0:
        begin = at
        while begin > end and (text[begin - 1].isascii() and (text[begin - 1].isalnum() or text[begin - 1] in "._%+-")):
            begin -= 1
        domain = DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            end = domain.end()
            yield "email", begin, end
        at = text.find("@", max(at + 1, end))


def rule_spans(text: str) -> list[Span]:
    """Spans whose format holds in full; per kind the leftmost ones that don't overlap."""
    found = list(mails(text))
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def candidates(text: str) -> list[Span]:
    """High-recall, possibly overlapping spans, each with the kinds that it may be."""
    out: list[Span] = []
    for m in LOOSE_NUMBER.finditer(text) if DIGIT.search(text) else ():
        # The whole number and, where it has wide gaps, the parts between them.
        parts = [m.span()] + [(m.start() + p.start(), m.start() + p.end()) for p in re.finditer(r"[^\x20]+(?:\x20[^\x20]+)*", m[0]) if p.end() - p.start() < len(m[0])]
        for start, end in parts:
            n = len(digits_of(text[start:end]))
            out += [(kind, start, end) for kind, fits in (("ip", text.count(".", start, end) == 3), ("card", 12 <= n <= 19), ("phone", 7 <= n <= 15)) if fits]
    if any(sign in text for sign in MAIL_SIGNS):
        out += [("email", *m.span()) for m in LOOSE_MAIL.finditer(text)]
    return out


def features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate."""
    kind, start, end = span
    piece = text[start:end]
    digits = digits_of(piece)
    groups = re.findall(r"[0-9]+", piece)
    before, after = text[max(0, start - 1) : start], text[end : end + 1]
    return [
        *(float(kind == k) for k in KINDS),
        len(piece),
        len(digits),
        len(groups),
        max(map(len, groups), default=0),
        max((int(g[-6:]) for g in groups), default=0),
        piece.count("."),
        piece.count("-") + piece.count(" "),
        float(piece[:1] == "+"),
        float("(" in piece),
        float(len(digits) >= 12 and luhn(digits)),
        float("@" in piece),
        float(before.isalnum()),
        float(after.isalnum()),
        float(before.isspace() or not before),
        float(bool(CONTEXT.search(text, max(0, start - 20), start))),
    ]


N_FEATURES = len(features("", ("ip", 0, 0)))


class Taken:
    """Places in a text that spans cover, as disjoint stretches in order."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end) - 1
        return before >= 0 and self.ends[before] > start

    def add(self, start: int, end: int) -> None:
        first, last = bisect_right(self.ends, start), bisect_left(self.starts, end)
        if first < last:
            start, end = min(start, self.starts[first]), max(end, self.ends[last - 1])
        self.starts[first:last], self.ends[first:last] = [start], [end]


@dataclass
class SpanModel:
    """Trees for all kinds and the lowest accepted score of each."""

    trees: Boosting
    thresholds: dict[str, float]

    def extra_spans(self, text: str, rules: list[Span]) -> list[Span]:
        """Accepted candidates that pass the check of their kind and don't overlap a span found by rule, best score first, without overlaps."""
        taken = Taken()
        for _, start, end in rules:
            taken.add(start, end)
        open_spans = [s for s in candidates(text) if not taken.overlaps(*s[1:]) and not fails(text, s)]
        if not open_spans:
            return []
        scores = self.trees.predict(np.array([features(text, s) for s in open_spans]))
        out: list[Span] = []
        for i in np.argsort(-scores, kind="stable"):
            kind, start, end = open_spans[i]
            if scores[i] >= self.thresholds[kind] and not taken.overlaps(start, end):
                taken.add(start, end)
                out.append(open_spans[i])
        return out


def loosened(kind: str, piece: str) -> list[str]:
    """Other ways to write a span that was found by rule, which the rules don't know."""
    groups = re.findall(r"[0-9]+", piece)
    if kind == "email":
        return [piece.replace("@", sign) for sign in (" [at] ", "[at]", " (at) ", "(at)")]
    if kind == "ip":
        return [dot.join(groups) for dot in (". ", " . ")]
    if kind == "card":
        return [gap.join(re.findall(r"[0-9]{1,4}", digits_of(piece))) for gap in (".", "/", " - ", "  ")]
    # Without its plus sign, an unbroken number can't be told from any other.
    return [piece[1:].strip(), *(gap.join(groups) for gap in (" ", "-", ".", "/"))] if len(groups) > 1 else []


def fails(text: str, span: Span) -> bool:
    """Whether a candidate can't be personal data of its kind, in whatever format."""
    kind, start, end = span
    piece = text[start:end]
    digits, groups = digits_of(piece), re.findall(r"[0-9]+", piece)
    if kind == "email":
        return not piece[-1].isalpha()
    if text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum():
        return True
    if kind == "ip":
        return len(groups) != 4 or any(int(g[-6:]) > 255 for g in groups)
    if kind == "card":
        return not luhn(digits)
    return not 9 <= len(digits) <= 15 or len(groups) == 1 or bool(DATE.match(piece)) or (len(digits) == 13 and digits[:3] in ("978", "979"))


def examples(text: str) -> Iterator[tuple[str, Span, bool]]:
    """Candidates that are known to be personal data or not, each with a text that it stands in.

    Spans found by rule are rewritten in looser formats where they stand.
    Candidates that fail the check of their kind are none. Others may be
    either, and are left out.
    """
    rules = rule_spans(text)
    for span in candidates(text):
        if not any(a < span[2] and span[1] < b for _, a, b in rules) and fails(text, span):
            yield text, span, False
    for kind, start, end in rules:
        before, after = text[max(0, start - 64) : start], text[end : end + 64]
        for piece in loosened(kind, text[start:end]):
            changed, wanted = before + piece + after, (kind, len(before), len(before) + len(piece))
            known = rule_spans(changed)
            for span in candidates(changed):
                if span[1] < wanted[2] and wanted[1] < span[2] and not any(a < span[2] and span[1] < b for _, a, b in known):
                    yield changed, span, span == wanted


def example_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bins: int = 32) -> tuple[DataFrame, list[np.ndarray]]:
    """How often each kind of example occurs in all texts, and the cut points of each feature.

    The cut points are quantiles of all examples. Each value is replaced by
    the cut point that it reaches, infinity above the last one: trees that
    split at cut points can't tell the two apart, and many examples become
    equal. Returns ``held_out``, true for every third text; ``example``, its
    features, 1 if it is personal data, and the number of its kind; and ``n``.
    """

    def run(texts: list[str]) -> list[list]:
        return [[[[*features(place, s), float(personal), float(KINDS.index(s[0]))] for place, s, personal in examples(text)] for text in texts]]

    held_out = F.pmod(F.xxhash64(F.lit("calibration"), id_column), F.lit(3)) == 0
    found = map_texts(docs, run, "found array<array<double>>", id_column, text_column)
    counts = cut_lineage(found.select(held_out.alias("held_out"), F.explode("found").alias("example")).groupBy("held_out", "example").agg(F.count("*").alias("n")))
    points = [i / bins for i in range(1, bins)]
    quantiles = counts.filter(~F.col("held_out")).agg(*(F.percentile(F.col("example")[i], points, F.col("n")) for i in range(N_FEATURES))).first()
    cuts = [np.unique(np.array(q or [], float)) for q in quantiles]

    def reached(value: Column, cuts: np.ndarray) -> Column:
        above = F.filter(F.array(*map(F.lit, cuts.tolist())).cast("array<double>"), lambda cut: cut >= value)
        return F.coalesce(F.get(above, F.lit(0)), F.lit(float("inf")))

    example = F.array(*(reached(F.col("example")[i], c) for i, c in enumerate(cuts)), *(F.col("example")[i] for i in (N_FEATURES, N_FEATURES + 1)))
    return counts.select("held_out", example.alias("example"), "n").groupBy("held_out", "example").agg(F.sum("n").alias("n")), cuts


def fit(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", precision: float = 0.98) -> SpanModel:
    """Train on the ``examples`` of all texts, which Spark counts by their features.

    Two thirds of the texts train the trees; the others set each kind's
    threshold so that ``precision`` of the accepted candidates are right.
    Where the rules find nothing in any text, nothing is ever added.
    """
    counts, cuts = example_counts(docs, id_column, text_column)
    rows = np.array(sorted((r.held_out, *r.example, r.n) for r in counts.collect()), float).reshape(-1, N_FEATURES + 4)
    train, test = (rows[rows[:, 0] == part, 1:] for part in (0, 1))
    trees = Boosting().fit(train[:, :N_FEATURES], train[:, -3], train[:, -1], cuts)
    scores = trees.predict(test[:, :N_FEATURES])

    def threshold(scores: np.ndarray, personal: np.ndarray, n: np.ndarray) -> float:
        """Halfway down to the best rejected score, so that spans a little unlike those seen are still accepted."""
        lowest = precise_threshold(scores, personal, n, precision)
        return lowest if lowest > 1 else min(lowest, max(0.5, (lowest + scores[scores < lowest].max(initial=0)) / 2))

    of = {kind: test[:, -2] == i for i, kind in enumerate(KINDS)}
    return SpanModel(trees, {kind: threshold(scores[rows], test[rows, -3], test[rows, -1]) for kind, rows in of.items()})


def find(docs: DataFrame, model: SpanModel | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of every whole text, one row per row of ``docs``.

    Returns ``id_column``, ``rules`` and ``spans``: comma-joined
    ``kind:start:end`` in characters, end exclusive, found by rule and with
    those that ``model`` adds; the number found by rule of each kind
    (``n_email`` and so on); and ``redacted``, the text with every span
    replaced by its kind in angle brackets. Null and empty texts have no
    spans and an empty ``redacted``.
    """

    def run(texts: list[str]) -> list[list]:
        rules = [rule_spans(text) for text in texts]
        spans = [[*r, *(model.extra_spans(text, r) if model else [])] for text, r in zip(texts, rules)]
        counts = [[sum(kind == k for k, _, _ in r) for r in rules] for kind in KINDS]
        return [[span_list(r, KINDS) for r in rules], [span_list(s, KINDS) for s in spans], *counts, [redact(t, s) for t, s in zip(texts, spans)]]

    return map_texts(docs, run, "rules string, spans string, n_email long, n_ip long, n_card long, n_phone long, redacted string", id_column, text_column)


def redact(text: str, spans: list[Span]) -> str:
    """Replace spans by ``<KIND>``; spans that overlap are replaced together, under the kind of the first."""
    if not spans:
        return text
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_texts(docs: DataFrame, model: SpanModel | None = None, text_column: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text_column`` replaced by its kind; nulls stay null."""
    ship_package(docs.sparkSession)

    def clean(text: str | None) -> str | None:
        rules = rule_spans(text) if text else []
        return redact(text, [*rules, *(model.extra_spans(text, rules) if model else [])]) if text else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text_column)
            for start, texts in slices(batch[at]):
                part = batch.slice(start, len(texts))
                yield part.set_column(at, text_column, pa.array([clean(t.as_py()) for t in texts], texts.type))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of what the rules find, and all spans."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = find(documents, fit(documents))
    return found.select("doc_id", *(f"n_{kind}" for kind in KINDS), F.sha2(F.col("rules").cast("binary"), 256).alias("base_sha256"), "spans")
