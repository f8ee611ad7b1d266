"""How the words of each source differ from the other sources of its language.

Equal texts of a language are one text with a number of documents per source,
so each is cut into terms once and its terms count as often as it occurs.
Pairs of sources are compared over the terms that they hold; what all absent
terms add follows from their number alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessellate.llm.words import slices, words_of
from tessellate.session import scratch_path, ship_package

#: Shares of a group's words are whole numbers of this many parts.
PARTS = 1_000_000_000
#: Bytes of text whose counts one task adds up before it hands them on.
SLICE_BYTES = 32_000_000
#: Counts of terms that one task compares at a time.
TASK_COUNTS = 500_000
#: Every byte as it counts in a term: A-Z in lower case, other ASCII characters as a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


def folded(texts: pa.Array) -> pa.Array:
    """The texts with A-Z in lower case and a space for every other ASCII character that isn't a letter."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    raw = texts.buffers()[2]
    data = _FOLD[np.frombuffer(raw, np.uint8)] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [texts.buffers()[0], texts.buffers()[1], pa.py_buffer(data)], offset=texts.offset)


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` there and the number of documents ``docs`` that hold it, from ``lang``, ``source`` and ``text`` without nulls."""
    ship_package(docs.sparkSession)
    keyed = docs.select("lang", "source", F.sha2("text", 256).alias("digest"), "text")
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies")).groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.min("text").alias("text")).join(copies, ["lang", "digest"]).select("lang", "text", "sources")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, some in slices(batch["text"], SLICE_BYTES):
                words = words_of(folded(some))
                _, example, term = np.unique(words.hashes(), return_index=True, return_inverse=True)
                names = pa.array([words.text(i).decode() for i in example], pa.string())
                held, n = np.unique(np.repeat(np.arange(len(some)), np.diff(words.first)) * len(names) + term, return_counts=True)
                text, term = np.divmod(held, max(len(names), 1))
                # Each term of a text goes to all sources that have the text.
                part = batch.slice(at, len(some))
                n_sources, entries = np.asarray(part["sources"].value_lengths()), part["sources"].flatten()
                row = np.repeat(np.arange(len(text)), n_sources[text])
                entry = np.arange(len(row)) + np.repeat((np.cumsum(n_sources) - n_sources)[text] - np.cumsum(n_sources[text]) + n_sources[text], n_sources[text])
                lang, source = part["lang"].dictionary_encode(), entries.field("source").dictionary_encode()
                place = (np.asarray(lang.indices)[text[row]] * len(names) + term[row]) * len(source.dictionary) + np.asarray(source.indices)[entry]
                place, to = np.unique(place, return_inverse=True)
                copies, totals = np.asarray(entries.field("copies"))[entry], np.zeros((2, len(place)), np.int64)
                np.add.at(totals[0], to, n[row] * copies)
                np.add.at(totals[1], to, copies)
                place, of_source = np.divmod(place, max(len(source.dictionary), 1))
                begins = np.flatnonzero(np.diff(place, prepend=-1))
                of_lang, of_term = np.divmod(place[begins], max(len(names), 1))
                held = pa.StructArray.from_arrays([source.dictionary.take(pa.array(of_source)), *map(pa.array, totals)], ["source", "n", "docs"])
                held = pa.ListArray.from_arrays(pa.array(np.append(begins, len(place)), pa.int32()), held)
                yield pa.RecordBatch.from_arrays([lang.dictionary.take(pa.array(of_lang)), names.take(pa.array(of_term)), held], ["lang", "term", "held"])

    # One exchange brings all counts of a term together; each task sends it once a language and slice.
    counts = texts.mapInArrow(count, "lang string, term string, held array<struct<source: string, n: bigint, docs: bigint>>").repartition("lang", "term")
    return counts.select("lang", "term", F.inline("held")).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def stored(rows: DataFrame) -> DataFrame:
    """The rows as a table in shared storage, whose size lets Spark choose its joins."""
    path = scratch_path(rows.sparkSession, "divergence")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def share(n: Column, total: Column) -> Column:
    """The share of ``n`` in ``total`` in whole parts; decimals, as the product may pass 64 bits."""
    return F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(PARTS).cast("decimal(10,0)"), total.cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, lang_column: str = "lang", source_column: str = "source", text_column: str = "text", least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare each source with every other of its language, and list the terms that set it apart.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case;
    a language keeps those in at least ``least_docs`` of its documents. A
    group's share p of a term is smoothed by one and counted in billionths;
    the gap between two shares is floor((p - q)^2 / q). Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair``
    the item is another source and the value the sum of the gaps over all kept
    terms (0 without any), in part ``term`` the item is a term more frequent in
    the source than in its language, the ``most_terms`` with the widest gaps.
    Null texts, languages and sources count as empty ones; an empty table
    gives no rows; repeated rows are documents of their own.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_column, "lang"), (source_column, "source"), (text_column, "text"))))
    term = Window.partitionBy("lang", "term")
    counts = term_counts(rows).withColumns({"docs": F.sum("docs").over(term), "n_lang": F.sum("n").over(term), "first": F.min("source").over(term) == F.col("source")})
    kept = stored(counts.filter(F.col("docs") >= least_docs).drop("docs"))
    of_lang = kept.groupBy("lang").agg(F.count_if("first").alias("v"), (F.count_if("first") + F.sum("n")).alias("lang_total"), F.ceil(F.count("*") / TASK_COUNTS).alias("tasks"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("held"))
    groups = rows.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").join(of_lang, "lang", "left")
    groups = groups.select("lang", "source", F.coalesce("v", F.lit(0)).alias("v"), (F.coalesce("total", F.lit(0)) + F.coalesce("v", F.lit(0))).alias("total"), F.coalesce("held", F.lit(0)).alias("held"), "lang_total", "tasks")
    groups = stored(groups.withColumn("absent", F.when(F.col("v") > 0, share(F.lit(0), F.col("total")))))
    shares = kept.join(groups.select("lang", "source", "total", "lang_total", "tasks"), ["lang", "source"]).select("lang", "source", "term", "tasks", share(F.col("n"), F.col("total")).alias("p"), share(F.col("n_lang"), F.col("lang_total")).alias("q"))

    # Over all terms of a source against the other's share of an absent term: one sum for each distinct count.
    levels = kept.groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    levels = levels.union(groups.filter("v > 0").select("lang", "source", F.lit(0), F.col("v") - F.col("held"))).join(groups.select("lang", "source", "total"), ["lang", "source"])
    levels = levels.select("lang", "source", "terms", share(F.col("n"), F.col("total")).alias("p"))
    others = groups.select("lang", F.col("source").alias("item"), "absent")
    plain = levels.join(others, "lang").groupBy("lang", "source", "item").agg(F.sum(F.col("terms") * gap(F.col("p"), F.col("absent"))).alias("value"))

    # What the other's own terms change about that.
    def compare(key: tuple, table: pa.Table, about: pa.Table) -> pa.Table:
        about = about.sort_by("source").combine_chunks()
        names, absent, p = about["source"].combine_chunks(), np.asarray(about["absent"]), np.asarray(table["p"])
        source, term = np.asarray(pc.index_in(table["source"].combine_chunks(), names)), table["term"].combine_chunks().dictionary_encode()
        order = np.argsort(source, kind="stable")
        n_terms, source, term, p = len(term.dictionary), source[order], np.asarray(term.indices)[order], p[order]
        begins = np.searchsorted(source, np.arange(len(names) + 1))
        present = np.flatnonzero(np.diff(begins))
        value = np.zeros((len(names), len(present)), np.int64)
        for i in range(len(names) if len(present) else 0):
            own = np.full(n_terms, absent[i])
            own[term[begins[i] : begins[i + 1]]] = p[begins[i] : begins[i + 1]]
            own = own[term]
            value[i] = np.add.reduceat((own - p) ** 2 // p - (own - absent[source]) ** 2 // absent[source], begins[present])
        a, b = np.divmod(np.arange(value.size), max(len(present), 1))
        columns = pa.array([key[0].as_py()] * value.size, pa.string()), names.take(pa.array(a)), names.take(pa.array(present[b])), pa.array(value.ravel())
        return pa.table(list(columns), ["lang", "source", "item", "value"])

    dealt = shares.select("lang", F.pmod(F.xxhash64("term"), "tasks").alias("task"), "term", "source", "p").groupBy("lang", "task")
    about = groups.filter("v > 0").select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1)).alias("task")).groupBy("lang", "task")
    changes = dealt.cogroup(about).applyInArrow(compare, "lang string, source string, item string, value long")
    every = groups.select("lang", "source").join(others.select("lang", "item"), "lang").withColumn("value", F.lit(0))
    pairs = plain.union(changes).union(every.select("lang", "source", "item", "value")).filter("source != item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    widest = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda part, values: values.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked("pair", pairs).union(ranked("term", widest).filter(F.col("rank") <= most_terms))


def document_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of all documents differ, language by language."""
    return source_divergence(spark.read.parquet(f"{base_dir}/documents.parquet"))
