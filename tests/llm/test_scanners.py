"""Secret and personal data scans of repeated, very long and packed texts. All credentials and numbers are made up for the tests."""

import base64
import random
import re
import time
import tracemalloc
import zlib
from urllib.parse import quote

from tessellate.llm import pii, secrets
from tessellate.llm.boosting import Boosting

INNER = 'token = "abcdef0123456789"'
PACKED = base64.b64encode(INNER.encode()).decode()


def plain_scan(text: str) -> set:
    """The rules for secrets in a text as it stands, one pattern each."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
    found = {("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12}
    found |= {("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
    return found | {("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16}


def test_plain_secrets_equal_their_rules():
    rng = random.Random(1)
    scraps = ["password", "API_KEY", "apikey", "Token", '"', "'", ":", "=", " ", "  ", "AKIA", "ABCD1234", "0123456789abcdef", "deadbeef", "x", "é", "\n", "/", "tokenſ", "aaaaaaaaaaaa"]
    for _ in range(5000):
        text = "".join(rng.choices(scraps, k=12))
        assert set(secrets.find_secrets(text)[0]) == plain_scan(text), text


def test_secret_encoded_twice_is_reported_twice():
    text = f"first {PACKED} then {PACKED} and {quote(INNER, safe='')}"
    places = [m.span() for m in re.finditer(re.escape(PACKED), text)]
    plain, found = secrets.find_secrets(text)
    assert [s[1:] for s in found if s[0] == "assign"][:2] == places and len([s for s in found if s[0] == "assign"]) == 3
    twice = base64.b64encode(text.encode()).decode()
    assert ("assign", 4, 4 + len(twice)) in secrets.find_secrets(f"see {twice} end")[1]


def test_packed_text_is_scanned_in_bounded_memory():
    # 300 MB of text in 0.4 MB of base64, the secret at its very end.
    engine, parts = zlib.compressobj(), []
    for _ in range(300):
        parts.append(engine.compress(b"word " * 200_000))
    packed = base64.b64encode(b"".join([*parts, engine.compress(INNER.encode()), engine.flush()])).decode()
    tracemalloc.start()
    found = secrets.find_secrets(packed)[1]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert ("assign", 0, len(packed)) in found and peak < 200_000_000


def test_taken_places_equal_comparing_all():
    rng = random.Random(2)
    for _ in range(200):
        taken, spans = pii.Taken(), []
        for _ in range(30):
            start = rng.randrange(60)
            end = start + rng.randrange(1, 8)
            assert taken.overlaps(start, end) == any(a < end and start < b for a, b in spans)
            if rng.random() < 0.5:
                taken.add(start, end)
                spans.append((start, end))
        assert taken.starts == sorted(taken.starts) and all(a < b for a, b in zip(taken.starts, taken.ends))


def test_time_for_many_numbers_grows_with_the_text(spark):
    rng = random.Random(3)
    number = lambda: f"{rng.choice(['+1 ', ''])}({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    model = pii.fit(spark.createDataFrame([(i, f"call {number()} today") for i in range(300)], "doc_id long, text string"))
    assert isinstance(model.trees, Boosting)
    text = ", ".join(number() for _ in range(40_000))
    begin = time.perf_counter()
    rules = pii.rule_spans(text)
    extra = model.extra_spans(text, rules)
    assert time.perf_counter() - begin < 40
    assert len(rules) > 15_000 and not {s[1:] for s in rules} & {s[1:] for s in extra}
