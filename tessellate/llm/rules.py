"""Quality rules learned as a decision list over text statistics.

Sequential covering learns one rule after another: a rule is a conjunction of
thresholds on a document's statistics, grown on one part of the labelled
documents, pruned on the other, and taken if it is precise there; the
documents that it covers are set aside before the next rule is learned. The
finished list is a single conditional expression, so Spark applies it inside
the same scan that computes the statistics.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.texts import sample_rows

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: What rules may test; shares are of all words, lines or characters.
MEASURES = ("n_words", "word_length", "symbol_share", "duplicate_line_share", "repeat_share")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self, found: Column) -> Column:
        return found[self.measure] > self.threshold if self.above else found[self.measure] <= self.threshold

    def holds(self, rows: np.ndarray) -> np.ndarray:
        values = rows[:, MEASURES.index(self.measure)]
        return values > self.threshold if self.above else values <= self.threshold


Rule = tuple[Condition, ...]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however the optimizer moves and repeats expressions."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside a run of three that occurs twice or more.

    Most texts repeat no run; only for the others are runs sorted, to find the places of equal ones.
    """
    runs = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))), 1, F.greatest(F.size(words) - 2, F.lit(0)))
    equal = lambda found, i, at: F.get(found, i + at)["run"] == F.get(found, i)["run"]
    places = lambda found: F.array_sort(
        F.transform(F.filter(found, lambda _, i: F.coalesce(equal(found, i, -1), F.lit(False)) | F.coalesce(equal(found, i, 1), F.lit(False))), lambda p: p["at"])
    )
    nothing = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = lambda found: F.aggregate(
        places(found), nothing, lambda a, at: F.struct((a["n"] + at + 3 - F.greatest(at, a["end"])).alias("n"), (at + 3).alias("end")), lambda a: a["n"]
    )
    in_order = lambda r: F.array_sort(F.transform(r, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), let(in_order(r), covered)).otherwise(0))


def statistics(text: Column) -> Column:
    """A struct of counts of a text, and of the shares that rules test."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = F.struct(
        let(words, lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated"))).alias("words"),
        let(F.translate(text, SPACES, ""), lambda t: F.struct(F.length(t).alias("n"), (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).alias("symbols"))).alias("chars"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again"))).alias("lines"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return let(
        counts,
        lambda c: F.struct(
            c["words"]["n"].cast("long").alias("n_words"),
            c["chars"]["n"].cast("long").alias("word_chars"),
            c["chars"]["symbols"].cast("long").alias("n_symbols"),
            c["lines"]["again"].cast("long").alias("n_dup_lines"),
            c["words"]["repeated"].cast("long").alias("n_repeat_words"),
            share(c["chars"]["n"], c["words"]["n"]).alias("word_length"),
            share(c["chars"]["symbols"], c["chars"]["n"]).alias("symbol_share"),
            share(c["lines"]["again"], c["lines"]["n"]).alias("duplicate_line_share"),
            share(c["words"]["repeated"], c["words"]["n"]).alias("repeat_share"),
        ),
    )


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts of every whole text, one row per row of ``docs``.

    Returns ``id_column``; ``n_words``; ``word_chars``, their characters;
    ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words inside a run of
    three words that occurs twice or more; and the shares that rules test.
    Null and empty texts count as texts without words.
    """
    return docs.select(id_column, statistics(F.col(text_column)).alias("found")).select(id_column, "found.*")


def grow(rows: np.ndarray, bad: np.ndarray, most: int = 4, cuts: int = 64) -> Rule:
    """Add the condition with the largest information gain until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < most and (~bad & inside).any():
        now = np.log2(max((bad & inside).sum(), 1e-9) / max(inside.sum(), 1))
        best, chosen = 1e-6, None
        for measure, values in zip(MEASURES, rows[inside].T):
            for threshold in np.unique(np.quantile(values, np.linspace(0, 1, cuts), method="lower")):
                for above in (True, False):
                    kept = values > threshold if above else values <= threshold
                    hits = (bad[inside] & kept).sum()
                    gain = hits * (np.log2(hits / kept.sum()) - now) if hits else 0
                    if gain > best:
                        best, chosen = gain, Condition(measure, above, float(threshold))
        if chosen is None:
            break
        rule += (chosen,)
        inside &= chosen.holds(rows)
    return rule


def covers(rule: Rule, rows: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(rows) for c in rule), np.ones(len(rows), bool))


def prune(rule: Rule, rows: np.ndarray, bad: np.ndarray) -> Rule:
    """The beginning of the rule that tells bad rows from good ones best on rows not used to grow it."""
    value = lambda r: ((inside := covers(r, rows)) & bad).sum() - 4 * (inside & ~bad).sum()
    return max((rule[:n] for n in range(len(rule), 0, -1)), key=value, default=())


def learn(labelled: DataFrame, label_column: str = "quality", id_column: str = "doc_id", precision: float = 0.95, most_rules: int = 12) -> list[Rule]:
    """Learn rules for label 0 from a bounded table of statistics with a label column.

    The rows are collected, so pass a sample; without bad rows there are no
    rules. A rule that covers too many good rows among those held back ends
    the search.
    """
    found = labelled.filter(F.col(label_column).isin(0, 1)).select(*MEASURES, label_column, (F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).alias("held")).collect()
    rows = np.array([r[: len(MEASURES)] for r in found], float).reshape(-1, len(MEASURES))
    bad, held = np.array([r[label_column] == 0 for r in found], bool), np.array([r.held for r in found], bool)
    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    while len(rules) < most_rules and (left & ~held & bad).any():
        rule = prune(grow(rows[left & ~held], bad[left & ~held]), rows[left & held], bad[left & held])
        inside = covers(rule, rows) & left
        if not rule or (inside & bad).sum() < max(2, precision * inside.sum()) or (inside & held & ~bad).sum() > (1 - precision) * max((inside & held).sum(), 1):
            break
        rules.append(rule)
        left &= ~inside
    return rules


def verdict(rules: list[Rule], found: Column) -> Column:
    """True for texts to keep, by their statistics: the first rule that holds rejects, and none keeps."""
    if not rules:
        return F.lit(True)
    conditions = [reduce(lambda a, b: a & b, (c.column(found) for c in rule)) for rule in rules]
    listed = reduce(lambda so_far, c: so_far.when(c, False), conditions[1:], F.when(conditions[0], False))
    return listed.otherwise(True)


def judgement(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most_rows: int = 8000) -> Column:
    """An expression over ``docs``: the statistics of its texts, ``base_failed`` and ``kept``, as a struct.

    ``labels`` has ``id_column`` and ``quality``; rules are learned from at
    most ``most_rows`` of them. ``base_failed`` holds for fewer than 50 words,
    or more than half of them in repeated runs; ``kept`` is false then, or if
    a rule rejects the text.
    """
    chosen = F.broadcast(sample_rows(labels.filter(F.col("quality").isNotNull()).select(id_column, "quality"), id_column, most_rows))
    sample = text_statistics(docs.join(chosen.select(id_column), id_column, "left_semi"), id_column, text_column)
    rules = learn(sample.join(chosen, id_column), id_column=id_column)
    failed = lambda s: (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return let(
        statistics(F.col(text_column)),
        lambda s: F.struct(*(s[c].alias(c) for c in columns), failed(s).alias("base_failed"), (~failed(s) & verdict(rules, s)).alias("kept")),
    )


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge all documents by rules learned from the labelled ones."""
    documents, labels = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "labels"))
    return documents.select("doc_id", judgement(documents, labels).alias("found")).select("doc_id", "found.*")
