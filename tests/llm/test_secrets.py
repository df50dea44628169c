import hashlib
import math
import random
import re
import string

from pyspark.sql import functions as F

from ledgerloom.llm.secrets import ALPHABETS, document_secrets, encoding_of, find_secrets, random_cuts, randomness, running_totals
from tests.llm.conftest import texts_of

FORMS = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
         ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]


def base_spans(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, form, group, least) in enumerate(FORMS)
             for m in form.finditer(text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def expected(docs):
    out = []
    for doc, text in docs:
        spans = base_spans(text)
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in spans)
        out.append((doc, *(sum(k == kind for k, *_ in spans) for kind, *_ in FORMS), hashlib.sha256(listed.encode()).hexdigest()))
    return sorted(out, key=repr)


def test_known_forms_in_given_and_made_up_texts(spark, odd):
    """Credentials here are random or made up for the test."""
    draw = random.Random(4)
    bits = ["token", "API_key", "apikey", "Secret", ": ", "=", ' = "', "'", " ", "\n", "é😀", "AKIA", "AKIAABCDEFGHIJ0123", "0123456789abcdef",
            "deadbeef", "Zz9+/_.=-", "password", "ABCDEFGHIJKLMNOP", "x1" * 6, "key"]
    docs = [tuple(r) for r in texts_of(spark, odd).collect()]
    docs += [(10_000 + i, "".join(draw.choice(bits) for _ in range(draw.randrange(40)))) for i in range(1500)]
    docs.append((20_000, "token=abcdefghijkl 😀 " * 3000))
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = find_secrets(frame).collect()
    for row in found:
        assert [(s["kind"], s["start"], s["end"]) for s in row["secrets"] if s["kind"] != "random"] == base_spans(row["text"])
    got = document_secrets(spark, odd).drop("spans").collect()
    assert sorted(map(tuple, got), key=repr) == expected([tuple(r) for r in texts_of(spark, odd).collect()])


def plain_randomness(value, alphabet):
    """The same three tests, one symbol at a time."""
    a, n = len(alphabet), len(value)
    x = [alphabet.index(c) - (a - 1) / 2 for c in value]
    chi = sum((value.count(c) - n / a) ** 2 / (n / a) for c in alphabet)
    z = ((chi / (a - 1)) ** (1 / 3) - 1 + 2 / (9 * (a - 1))) / math.sqrt(2 / (9 * (a - 1)))
    changes = sum((p < 0) != (q < 0) for p, q in zip(x, x[1:]))
    serial = sum(p * q for p, q in zip(x, x[1:])) / ((a * a - 1) / 12)
    ps = [math.erfc(z / math.sqrt(2)) / 2, *(math.erfc(abs(v) / math.sqrt(2 * (n - 1))) for v in (2 * changes - n + 1, serial))]
    e = -sum(math.log(max(p, 1e-300)) for p in ps)
    return math.exp(-e) * (1 + e + e * e / 2)


def test_battery_matches_plain_tests_and_is_even_for_random_strings(spark):
    draw = random.Random(6)
    rows = [(name, "".join(draw.choice(letters) for _ in range(draw.randrange(20, 90)))) for name, letters in ALPHABETS.items() for _ in range(400)]
    frame = spark.createDataFrame(rows, "made_in string, value string")
    got = frame.select("*", encoding_of(F.col("value")).alias("encoding"), randomness(F.col("value"), F.col("made_in")).alias("p")).collect()
    assert sum(r["encoding"] == r["made_in"] for r in got) > 0.98 * len(got)
    for r in got:
        assert math.isclose(r["p"], plain_randomness(r["value"], ALPHABETS[r["made_in"]]), abs_tol=1e-5)
    for name in ALPHABETS:
        assert 0.4 < sum(r["p"] for r in got if r["made_in"] == name) / 400 < 0.6


def test_ordinary_strings_are_held_back(spark):
    """Random keys and wordy identifiers, both made up, in one collection."""
    draw = random.Random(8)
    key = lambda: "".join(draw.choice(string.ascii_letters + string.digits) for _ in range(40))
    words = ["user", "Account", "get", "2024", "Report", "region", "Total", "Sales", "month", "v2", "Export"]
    name = lambda: "".join(draw.choice(words) for _ in range(12))[:50] + "7a"
    rows = [(i, key() if i % 3 == 0 else name()) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    flagged = [r["doc_id"] for r in find_secrets(frame).where("exists(secrets, s -> s.kind = 'random')").collect()]
    wrong = sum(i % 3 != 0 for i in flagged)
    assert len(flagged) - wrong > 850 and wrong < 0.1 * len(flagged)
    assert random_cuts(frame.where("doc_id % 3 <> 0 and doc_id % 30 = 1")) == {}


def test_running_totals_of_long_arrays(spark):
    row = spark.range(1).select(running_totals(F.transform(F.sequence(F.lit(1), F.lit(2000)), lambda x: x.cast("bigint"))).alias("t")).first()
    assert row["t"] == [n * (n + 1) // 2 for n in range(2001)]


def test_odd_rows(spark, odd_texts):
    found = find_secrets(odd_texts.selectExpr("*", "'mine' secrets"))
    assert found.columns == [*odd_texts.columns, "secrets"] and found.count() == odd_texts.count()
    assert found.where("size(secrets) > 0").count() == 0
    assert find_secrets(odd_texts.limit(0)).count() == 0
