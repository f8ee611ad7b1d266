"""Source divergence against a plain version of its rule. All texts are made up for the tests."""

import random
import re
from collections import Counter

from tessellate.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def expected_divergence(rows, least=3, most=200) -> set:
    texts, df = {}, Counter()
    for text, lang, source in rows:
        terms = Counter(t.translate(LOWER) for t in TERM.findall(text or ""))
        texts.setdefault((lang or "", source or ""), Counter()).update(terms)
        df.update((lang or "", t) for t in terms)
    out = set()
    for lang in {g[0] for g in texts}:
        kept = [t for (of, t), n in df.items() if of == lang and n >= least]
        sources = {s: c for (of, s), c in texts.items() if of == lang}
        whole = sum(sources.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, q = {s: shares(c) for s, c in sources.items()}, shares(whole)
        gap = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = {o: sum(gap(p[s][t], p[o][t]) for t in kept) for o in sources if o != s}
            terms = {t: gap(p[s][t], q[t]) for t in kept if sources[s][t] and p[s][t] > q[t]}
            for part, values, top in (("pair", pairs, None), ("term", terms, most)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:top]
                out |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return out


def some_rows() -> list[tuple]:
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("ka", "Li", "mö", "שλ", "ZU") for b in "abcdefgh"] + ["don't", "x1y", "[a]"]
    text = lambda n: rng.choice(" \n,.").join(rng.choices(words, k=n))
    copied = text(40)
    rows = [(rng.choice([text(rng.randint(1, 60)), copied]), rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "c", None, "Ä"])) for _ in range(150)]
    return rows + [(None, "en", "silent"), ("", "fr", "a"), ("only here", "fr", "b"), ("long " * 50_000, "en", "a")]


def test_source_divergence(spark):
    rows = some_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, value int").repartition(5)
    found = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_divergence(rows)
    assert divergence.source_divergence(docs.limit(0)).collect() == []


def test_only_the_widest_terms_are_listed(spark):
    rows = some_rows()
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    assert {tuple(r) for r in divergence.source_divergence(docs, most_terms=4).collect()} == expected_divergence(rows, most=4)
