"""Each operator against a plain version of its rule, on small rows with nulls, empty texts, repeats and clashing columns.

All texts, credentials and personal data are made up for the tests.
"""

import base64
import gzip
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessellate.llm import archives, bpe, decontaminate, near_copies, pii, quality, rules, scoring, secrets, substrings

WORDS = [f"w{i}" for i in range(300)]
SPACE_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def some_texts() -> list[str | None]:
    rng = random.Random(1)
    text = lambda n: " ".join(rng.choices(WORDS, k=n))
    long = text(400)
    near = long.split()
    near[200] = "changed"
    passage = text(25)
    return [long, long, " ".join(near), None, "", " \n\t", "one", text(60) + " " + passage, passage + "\n" + text(60), text(3000), f"{passage} x {passage}", "É a É a É a É"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"{i}", i) for i, t in enumerate(some_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, n_words long").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("doc_id < 0")


def by_id(frame) -> dict:
    return {r.doc_id: r for r in frame.collect()}


def test_repeated_passages(docs, empty):
    seen, expected = set(), {}
    for i, text in enumerate(some_texts()):
        words = SPACE_WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone))
    found = by_id(substrings.remove_repeats(docs))
    assert {i: (r.n_words, r.n_removed, r.kept) for i, r in found.items()} == expected
    assert expected[1][1] == 400
    assert substrings.remove_repeats(empty).collect() == []


def test_near_copies(docs, empty):
    sets = []
    for text in some_texts():
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = by_id(near_copies.near_copy_groups(docs, width=3, percent=85))
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert group[2] == 0
    assert near_copies.near_copy_groups(empty).collect() == []


def test_links_reach_through_others():
    rows = [np.arange(a, a + 100, dtype=np.uint64) for a in (0, 8, 16, 24, 500)]
    assert len(set(near_copies.linked_groups(rows, 85)[:4])) == 1
    assert len(set(near_copies.linked_groups(rows, 85))) == 2
    assert len(set(near_copies.linked_groups(rows, 86))) == 5


def test_benchmark_overlap(spark, docs, empty):
    texts = some_texts()
    items = [(7, " ".join(texts[7].split()[58:80])), (8, "One!"), (9, None), (10, "--"), (11, "zz yy xx")]
    found = by_id(decontaminate.overlaps(docs, spark.createDataFrame(items, "item_id long, text string")))
    cut = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    for i, text in enumerate(texts):
        words, hit, items_here = cut(text), set(), set()
        for item, wanted in items:
            wanted = cut(wanted)
            n = min(13, len(wanted))
            windows = {tuple(wanted[k : k + n]) for k in range(len(wanted) - n + 1)} if n else set()
            for k in range(len(words) - n + 1):
                if n and tuple(words[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    items_here.add(str(item))
        row = found[i]
        assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (len(words), len(hit), sorted(items_here), bool(hit) and 20 * len(hit) >= len(words))
    assert decontaminate.overlaps(empty, spark.createDataFrame(items, "item_id long, text string")).collect() == []
    assert not any(r.n_hit for r in decontaminate.overlaps(docs, spark.createDataFrame([], "item_id long, text string")).collect())


def test_rules_reject_bad_texts_only(spark):
    rng = random.Random(2)
    text = lambda bad: " ".join(w + "###" * bad for w in rng.choices(WORDS, k=80))
    rows = [(i, text(i % 3 == 0), int(i % 3 != 0)) for i in range(300)] + [(300, None, 1), (301, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    judged = by_id(frame.select("doc_id", rules.judgement(frame.drop("quality"), frame.select("doc_id", "quality")).alias("j")).select("doc_id", "j.*"))
    assert all(judged[i].kept == (i % 3 != 0) for i in range(300))
    assert judged[300].base_failed and judged[300].n_words == 0 and not judged[301].kept


def test_rule_statistics(docs):
    found = by_id(rules.text_statistics(docs))
    assert (found[10].n_words, found[10].n_repeat_words) == (51, 50)
    assert (found[11].n_words, found[11].n_repeat_words) == (7, 7)
    assert (found[3].n_words, found[5].n_words, found[6].word_chars) == (0, 0, 3)


def test_bpe_equals_the_library(docs, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["aaaaaaa Straße's 12½", "a<|endoftext|>b", "ΑΣ\x1cΣ é", "\x00"]
    tokenizer = bpe.Tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text, ids in zip(odd, bpe.encode_texts(tokenizer, odd)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    for i, row in by_id(bpe.decode(bpe.encode(docs))).items():
        wanted = library.encode(some_texts()[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        assert row.decoded == library.decode(wanted, skip_special_tokens=False)
    assert bpe.encode(empty).collect() == []


def test_quality_scores_unseen_texts(spark):
    rng = random.Random(3)
    text = lambda bad: " ".join(w.upper() + "!!" if bad else w for w in rng.choices(WORDS, k=120))
    frame = spark.createDataFrame([(i, text(i % 2), 1 - i % 2) for i in range(400)] + [(400, None, 1), (401, "", 0)], "doc_id long, text string, quality int")
    model = quality.fit(frame.filter("doc_id < 300 OR doc_id >= 400"))
    scores = by_id(quality.score(frame, model))
    assert sum((scores[i].score >= 0.5) == (i % 2 == 0) for i in range(300, 400)) >= 97
    assert 0 <= scores[400].score == scores[401].score <= 1


def test_secrets_in_layers(spark):
    inner = 'token = "abcdef0123456789"'
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    texts = [f"é {inner} AKIAABCDEFGHIJKLMN", f"see {base64.b64encode(packed.encode()).decode()} end", "secret%3Dabcdefghijkl", "password=short", None, ""]
    found = by_id(secrets.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert found[0].plain == found[0].spans == "assign:2:27,hex:11:27,access:29:47"
    assert (found[0].n_assign, found[0].n_access, found[0].n_hex) == (1, 1, 1)
    end = len(texts[1]) - 4
    assert found[1].plain == "" and found[1].spans == f"assign:4:{end},hex:4:{end}"
    assert found[2].plain == "" and found[2].spans == "assign:0:21"
    assert found[3].spans == found[4].spans == found[5].spans == ""


def test_secrets_in_wrapped_and_glued_base64():
    rng = random.Random(5)
    inner = 'token = "abcdef0123456789" ' + "".join(rng.choices("ghijklmnop", k=200))
    lines = lambda raw, width: "\n".join(re.findall(f".{{1,{width}}}", base64.b64encode(raw).decode()))
    packed, plain = lines(gzip.compress(inner.encode()), 64), lines(b"x" * 40 + inner[:50].encode(), 64)
    for before, piece, after in (("", packed, ""), ("internationalization\n", packed, ""), ("key_", packed, ""), ("", plain, "\nthe end"), ("/d/", lines(inner.encode(), 999), " end")):
        assert "\n" in piece or before == "/d/"
        assert secrets.find_secrets(before + piece + after)[1][0] == ("assign", len(before), len(before + piece))


def test_personal_data_is_redacted(spark):
    texts = ["mail a.b@c.example.org, call +1 (017) 555-7713", "card 4111 1111 1111 1111 at 10.0.0.255", "4111 1111 1111 1112 and 10.0.0.256", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in pii.redact_texts(frame).orderBy("doc_id").collect()] == [
        "mail <EMAIL>, call <PHONE>", "card <CARD> at <IP>", "4111 1111 1111 1112 and 10.0.0.256", None, ""
    ]
    found = by_id(pii.find(frame, pii.fit(frame)))
    assert found[0].rules == "email:5:22,phone:29:46" and found[4].spans == ""


def test_personal_data_in_loose_formats_is_added(spark):
    rng, plain = random.Random(6), "some words of a letter that asks for more".split()
    number = lambda n: "".join(rng.choices("123456789", k=n))
    strict = [lambda: f"+1 ({number(3)}) 555-{number(4)}", lambda: f"{rng.choice(plain)}.{number(2)}@mail.example.com", lambda: number(16), lambda: number(10)]
    rows = [(i, " ".join([*rng.choices(plain, k=5), strict[i % 4](), *rng.choices(plain, k=5)])) for i in range(600)]
    model = pii.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    for text, kind, piece in (("call 1 (217) 555-7713 now", "phone", "1 (217) 555-7713"), ("ask jo.fox [at] host.example.org, please", "email", "jo.fox [at] host.example.org")):
        assert model.extra_spans(text, pii.rule_spans(text)) == [(kind, text.index(piece), text.index(piece) + len(piece))]
    assert model.extra_spans("number 1694893019 of the list", []) == []


def test_personal_data_is_learned_from_all_texts(spark):
    """Made-up addresses stand only in the last 300 of 4400 texts, by the hash of their id."""
    ids = [r.id for r in spark.range(4400).orderBy(F.xxhash64("id")).collect()]
    text = lambda at: f"write to jo.fox{at}@mail.example.org today" if at >= 4100 else f"order 1234 of {at} today"
    model = pii.fit(spark.createDataFrame([(i, text(at)) for at, i in enumerate(ids)], "doc_id long, text string"))
    assert model.extra_spans("write to ann.lee [at] mail.example.org today", []) == [("email", 9, 38)]


def test_personal_data_is_found_beside_long_texts_without_any(spark):
    """Each text is longer than those that are looked at together; the numbers and addresses are made up."""
    plain = "only words " * 400_000
    texts = [plain, "call +1 (217) 555-7713, " + plain, plain, None, "jo.fox@mail.example.org " + plain]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = by_id(pii.find(frame, pii.fit(frame)).drop("redacted"))
    assert [found[i].rules for i in range(5)] == ["", "phone:5:22", "", "", "email:0:23"]


def test_text_probabilities(docs, empty):
    found = by_id(scoring.text_probabilities(docs, F.col("doc_id") != 9))
    counts: dict = {}
    tokens = [[*(t or "").lower().split(), None] for t in some_texts()]
    for i, words in enumerate(tokens):
        for w in words if i != 9 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in enumerate(tokens):
        expected = sum(np.log10((counts.get(w, 0) + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert found[i].base_score == pytest.approx(expected) and found[i].score < 0
    assert scoring.text_probabilities(empty).collect() == []


def test_word_order_is_learned_from_the_ends_of_long_texts(spark):
    rng = random.Random(4)
    turns = ["north", "east", "south", "west"]
    texts = [" ".join(rng.choices(WORDS, k=2100) + turns * 500) for _ in range(30)] + [" ".join(turns * 50)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(scoring.text_probabilities(frame, F.col("doc_id") < 30))[30]
    assert found.score > found.base_score / 2


def test_archives_round_trip(spark, tmp_path):
    payloads = [b"x" * 150, b"x" * 150, b"small", b"small", b"", "é\r\n\r\nWARC/1.1\r\n".encode() * 20]
    about = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    arc = b"filedesc://a.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(about) + about
    for i, payload in enumerate(payloads):
        block = b"HTTP/1.1 200 OK\r\nX-Id: %d\r\n\r\n" % i + payload
        arc += b"http://a.example/%d 192.0.2.1 20240102030405 text/html %d\n" % (i, len(block)) + block + b"\n"
    number = F.regexp_extract("http", "X-Id: ([0-9]+)", 1).cast("long")
    records = archives.convert(spark.createDataFrame([(bytearray(arc),), (None,), (bytearray(gzip.compress(arc[:60])),)], "content binary"))
    archives.write_warc(archives.with_revisits(records, number), f"{tmp_path}/warc")
    back = {r.n: r for r in archives.read_warc(spark, f"{tmp_path}/warc").withColumn("n", number).collect()}
    for i, payload in enumerate(payloads):
        assert (back[i].payload_bytes, back[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert back[i].record_type == ("revisit" if i == 1 else "response") and back[i].date == "2024-01-02T03:04:05Z"
    assert back[1].refers_to == back[0].record_id and bytes(back[5].payload) == payloads[5]


def arc_file(records: list[tuple[bytes, bytes]], version: bytes = b"1", made: bytes = b"20240101000000") -> bytes:
    """An ARC file made up for the tests: record lines without their length, and blocks."""
    about = version + b" 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    parts = [b"filedesc://a.arc 0.0.0.0 %s text/plain %d\n" % (made, len(about)) + about]
    return b"".join(parts + [b"%s %d\n%s\n" % (line, len(block), block) for line, block in records])


def test_damaged_archives_keep_what_can_be_read(spark):
    line = lambda i, date=b"20240102030405": b"http://a.example/%d 192.0.2.1 %s text/html" % (i, date)
    page = b"HTTP/1.0 200 OK\nA: b\n\n<p>page</p>"
    good = arc_file([(line(i), page) for i in range(3)])
    noise = random.Random(3).randbytes(200_000)
    long = gzip.compress(arc_file([(line(0), page), (line(1), noise)]))
    cases = {
        "cut gzip": (long[:100_000], ["http://a.example/0"], {"compressed data is cut short", "record is cut short"}),
        "damaged gzip": (long[:150_000] + b"\xff" * 5000, None, None),
        "version": (arc_file([(line(0), page)], b"7"), [], {"unknown version '7'"}),
        "length": (good.replace(b"/1 192.0.2.1 20240102030405 text/html %d" % len(page), b"/1 192.0.2.1 20240102030405 text/html ten"), ["http://a.example/0", "http://a.example/2"], {"line states no length"}),
        "too long": (good.replace(b"/1 192.0.2.1 20240102030405 text/html %d" % len(page), b"/1 192.0.2.1 20240102030405 text/html 99999"), ["http://a.example/0", "http://a.example/2"], {"record is cut short"}),
        "no archive": (b"some made-up text", [], {"unknown version ''"}),
        "empty": (b"", [], set()),
    }
    for name, (content, uris, faults) in cases.items():
        rows = archives.convert(spark.createDataFrame([(bytearray(content),)], "content binary")).collect()
        if uris is None:
            assert any(r.fault for r in rows), name
            continue
        assert [r.uri for r in rows if r.fault is None] == uris and {r.fault for r in rows if r.fault} == faults, name
        assert all(bytes(r.payload) == b"<p>page</p>" for r in rows if r.fault is None), name


def test_written_archives_are_valid(spark, tmp_path):
    html = b"HTTP/1.1 200 OK\r\n\r\n" + b"y" * 200
    records = [(b"http://a.example/ 192.0.2.1 00000000000000 text/html", html), (b"http://b.example/ 192.0.2.1 20240102030405 text/html", html)]
    records += [(b"dns:a.example 192.0.2.1 20240102030405 text/dns", b"20240102\na.example. 60 IN A 192.0.2.1\n"), (b"http://c.example/ 192.0.2.1 20240102030405 text/html", b"HTTP/1.1 200 OK\r\n\r\n\xff\xfe\x00")]
    found = archives.with_revisits(archives.convert(spark.createDataFrame([(bytearray(arc_file(records)),)], "content binary")), F.col("uri"))
    archives.write_warc(found.coalesce(1), f"{tmp_path}/warc")
    (name,) = [n for n in os.listdir(f"{tmp_path}/warc") if n.startswith("part-")]
    with open(f"{tmp_path}/warc/{name}", "rb") as file:
        content = file.read()
    members = []
    while content:
        reader = zlib.decompressobj(31)
        members.append(reader.decompress(content))
        content = reader.unused_data
    heads = {re.search(rb"Target-URI: (\S+)", m)[1]: m for m in members}
    assert len(members) == 4 and all(m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") and b"WARC-Date: 20" in m for m in members)
    assert b"WARC-Date: 2024-01-01T00:00:00Z" in heads[b"http://a.example/"]
    assert b"WARC-Type: revisit" in heads[b"http://b.example/"] and b"WARC-Profile: http" in heads[b"http://b.example/"]
    assert b"WARC-Type: resource" in heads[b"dns:a.example"] and b"Content-Type: text/dns" in heads[b"dns:a.example"]
    back = {r.uri: r for r in archives.read_warc(spark, f"{tmp_path}/warc").collect()}
    assert bytes(back["http://c.example/"].payload) == b"\xff\xfe\x00" and all(r.fault is None for r in back.values())
    sources = {r.key: r.refers_to for r in archives.record_sources(archives.read_warc(spark, f"{tmp_path}/warc"), F.col("uri")).collect()}
    assert sources == {"http://a.example/": None, "http://b.example/": "http://a.example/", "dns:a.example": None, "http://c.example/": None}


def test_damaged_warc_files_keep_what_can_be_read():
    record = lambda i, length: b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <%d>\r\nContent-Length: %s\r\n\r\ntext\r\n\r\n" % (i, length)
    rows = list(archives.warc_records(record(0, b"4") + record(1, b"x") + record(2, b"4") + record(3, b"400")))
    assert [(r[1], r[-1]) for r in rows] == [("<0>", None), ("<1>", "header states no length"), ("<2>", None), ("<3>", "record is cut short")]


def test_pairs_at_the_threshold_are_found(spark):
    rng = random.Random(8)
    rows = []
    for i in range(500):
        words = [f"p{i}-{j}" for j in range(222)]  # 220 runs of three words
        changed = list(words)
        for at in rng.sample(range(3, 219, 5), 5) + [1]:  # each change replaces up to three runs
            changed[at] = "new"
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(changed))]
    found = by_id(near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=85))
    runs = lambda text: {tuple(text.split()[i : i + 3]) for i in range(220)}
    assert all(85 * len(runs(a) | runs(b)) <= 100 * len(runs(a) & runs(b)) <= 88 * len(runs(a) | runs(b)) for (_, a), (_, b) in zip(rows[::2], rows[1::2]))
    assert all(found[i].component_id == i - i % 2 for i in found)
