r"""Secret scan: find credentials by their form, and strings that pass for random by a battery of tests.

Known forms are found by pattern: ``assign`` (a password or token given a
value), ``access`` (cloud access keys) and ``hex`` (long hexadecimal strings).

Keys of unknown form look like random draws from an encoding's alphabet.  For
every long string of letters and digits the encoding is inferred, and three
tests ask how likely a random string is to look like this one:

* chi-squared: are all symbols of the alphabet used alike?
* runs: how often does the string change between both halves of the alphabet?
* serial correlation: does a symbol tell anything about the next one?

Random strings have evenly spread p-values, while names and words pile up at
small ones.  The upper half of the p-values therefore tells how many random
strings there are among all strings of one encoding and similar length, and
what exceeds that number below is ordinary text.  The cut is placed, for each
encoding and length, where ordinary text makes up no more than ``false_share``
of what is reported.  Short strings say little, so their cut is high, or they
are not reported at all.

All steps are column expressions; the only table brought together is the
count of strings by encoding, length and p-value.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.words import quoted
from ledgerloom.tables import read_table

#: Kind, pattern, and the group that needs a least number of characters.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]{16,}", 0, 16),
]

#: One of these words is in every text with an ``assign``, and looking for them is much cheaper than the pattern.
ASSIGNED = ["password", "passwd", "secret", "token", "apikey", "api_key"]

#: Strings put to the tests, and the alphabets of the encodings they may be in.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
#: True of a text that holds such a string with a digit in it: ten or more characters stand before or after the digit.
HAS_CANDIDATE = r"[0-9](?:[A-Za-z0-9+/_-]{10}|(?<=[A-Za-z0-9+/_-]{11}))"
ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}

#: Between any two characters.
SYMBOLS = "(?<=.)(?=.)"
#: Share of ordinary strings among the reported ones that is put up with.
FALSE_SHARE = 0.05
#: p-values are counted in so many steps.
STEPS = 100
#: Values added up one by one before a new block of them begins.
BLOCK = 512


def running_totals(sizes: Column) -> Column:
    """0 and the sum after each value of a non-empty array.

    Higher-order functions copy an array to extend it, so it is built in
    blocks, and a text with very many places stays cheap.
    """
    add = lambda done, size: F.array_append(done, F.element_at(done, -1) + size)
    total = lambda values: F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)
    blocks = F.transform(F.sequence(F.lit(1), F.size(sizes), F.lit(BLOCK)), lambda at: F.slice(sizes, at, BLOCK))
    starts = F.aggregate(F.transform(blocks, total), F.array(F.lit(0).cast("bigint")), add)
    within = F.zip_with(blocks, F.slice(starts, 1, F.size(starts) - 1), lambda block, start: F.slice(F.aggregate(block, F.array(start), add), 2, F.size(block)))
    return F.concat(F.array(F.lit(0).cast("bigint")), F.flatten(within))


def matches(df: DataFrame, text: str, pattern: str, group: int, name: str, where: Column | None = None) -> DataFrame:
    """Add all matches of ``pattern``: ``start`` and ``end`` in characters, and the ``value`` of ``group``.

    What lies between the matches gives their places.  ``where`` is a cheaper
    test that is true of every text with a match.
    """
    text_, whole, found = F.col(text), F.col("_whole"), F.col("_found")
    every = F.regexp_extract_all(text_, F.lit(pattern), F.lit(0))
    df = df.withColumn("_whole", every if where is None else F.when(where, every))
    df = df.withColumn("_found", F.when(F.size(whole) > 0, F.struct(
        F.transform(F.split(text_, pattern, -1), lambda gap: F.char_length(gap).cast("bigint")).alias("gaps"),
        F.transform(whole, lambda m: F.char_length(m).cast("bigint")).alias("sizes"),
        (F.regexp_extract_all(text_, F.lit(pattern), F.lit(group)) if group else whole).alias("values"))))
    both = F.zip_with(F.slice(found["gaps"], 1, F.size(found["sizes"])), found["sizes"], lambda gap, size: gap + size)
    df = df.withColumn("_totals", F.when(found.isNotNull(), running_totals(both)))
    ends = F.slice("_totals", 2, F.size(found["sizes"]))
    places = F.transform(F.arrays_zip(ends.alias("end"), found["sizes"].alias("size"), found["values"].alias("value")),
                         lambda m: F.struct((m["end"] - m["size"]).alias("start"), m["end"].alias("end"), m["value"].alias("value")))
    none = F.expr("cast(array() as array<struct<start:bigint,end:bigint,value:string>>)")
    return df.withColumn(name, F.coalesce(F.when(found.isNotNull(), places), none)).drop("_whole", "_found", "_totals")


def given(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` names it."""
    return F.element_at(F.transform(F.array(value), then), 1)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (Abramowitz and Stegun 7.1.26)."""
    def tail(v: Column) -> Column:
        x, t = v["z"], v["t"]
        half = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * F.exp(-x * x / 2) / 2
        return F.when(x >= 0, half).otherwise(1 - half)

    return given(z, lambda x: given(F.struct(x.alias("z"), (1 / (1 + 0.3275911 / math.sqrt(2) * F.abs(x))).alias("t")), tail))


def encoding_of(value: Column) -> Column:
    """The narrowest encoding whose alphabet covers a string; null for words and numbers."""
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.when(mixed & value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), "hex").when(mixed & value.rlike("^[A-Z2-7]+$"), "base32").when(mixed, "base64")


def randomness(value: Column, encoding: Column) -> Column:
    """How well a string fits random draws from its encoding: the three tests' p-values combined by Fisher's method."""
    def battery(part: Column) -> Column:
        text, alphabet, n = part["text"], part["alphabet"], F.char_length(part["text"]).cast("double")
        symbols = F.char_length(alphabet).cast("double")
        uses = F.transform(F.split(alphabet, SYMBOLS), lambda s: n - F.char_length(F.replace(text, s, F.lit(""))))
        squares = F.aggregate(uses, F.lit(0.0), lambda a, u: a + u * u)
        free = symbols - 1
        spread = F.sqrt(2 / (9 * free))
        # Wilson and Hilferty: the cube root of a chi-squared value is close to normal.
        uniform = upper_tail((F.cbrt((symbols / n * squares - n) / free) - (1 - 2 / (9 * free))) / spread)
        number = F.transform(F.split(text, SYMBOLS), lambda s: F.instr(alphabet, s) - (symbols + 1) / 2)
        products = given(number, lambda v: F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: a * b))
        changes = F.aggregate(products, F.lit(0.0), lambda a, p: a + F.when(p < 0, 1.0).otherwise(0.0))
        changes = 2 * upper_tail(F.abs(2 * changes - (n - 1)) / F.sqrt(n - 1))
        serial = F.aggregate(products, F.lit(0.0), lambda a, p: a + p)
        serial = 2 * upper_tail(F.abs(serial) / ((symbols * symbols - 1) / 12 * F.sqrt(n - 1)))
        log = lambda p: F.log(F.greatest(p, F.lit(1e-300)))
        return -(log(uniform) + log(changes) + log(serial))

    text = F.when(encoding == "hex", F.lower(value)).when(encoding == "base64", F.translate(value, "-_", "+/")).otherwise(value)
    alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), encoding)
    evidence = given(F.struct(text.alias("text"), alphabet.alias("alphabet")), battery)
    return given(evidence, lambda e: F.exp(-e) * (1 + e + e * e / 2))


def _tested(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the strings that are in some encoding, each with its group and the step its p-value falls in."""
    df = matches(df, text, CANDIDATE, 0, name, F.col(text).rlike(HAS_CANDIDATE))
    coded = F.filter(F.transform(name, lambda m: F.struct(m["start"], m["end"], m["value"], encoding_of(m["value"]).alias("encoding"))),
                     lambda m: m["encoding"].isNotNull())
    group = lambda m: F.concat_ws("-", m["encoding"], F.floor(F.log2(F.char_length(m["value"]))))
    step = lambda m: F.least(F.floor(randomness(m["value"], m["encoding"]) * STEPS), F.lit(STEPS - 1)).cast("int")
    return df.withColumn(name, coded).withColumn(name, F.transform(name, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), group(m).alias("group"), step(m).alias("step"))))


def random_cuts(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> dict[str, int]:
    """For each encoding and length, the lowest step of p-values from which on strings are reported.

    A surplus of ordinary strings counts once it exceeds what chance explains
    (twice the square root of the number of strings).  Groups without a cut
    are missing.
    """
    counts = _tested(docs.select(F.col(quoted(text)).alias("text")), "text", "found").select(F.explode("found").alias("m"))
    counts = counts.groupBy("m.group", "m.step").count()
    above = Window.partitionBy("group").orderBy(F.desc("step"))
    whole = Window.partitionBy("group")
    half = STEPS // 2
    counts = counts.withColumns({"n": F.sum("count").over(above), "upper": F.sum(F.when(F.col("step") >= half, F.col("count")).otherwise(0)).over(whole)})
    # Steps without strings are left out, which only moves a cut up to the next string.
    surplus = F.col("n") - F.col("upper") * (STEPS - F.col("step")) / half
    good = counts.where(F.col("step") > 0).where(surplus - 2 * F.sqrt("n") <= false_share * F.col("n"))
    # One row for each encoding and doubling of length.
    return {r["group"]: r["cut"] for r in good.groupBy("group").agg(F.min("step").alias("cut")).collect()}


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """Add ``secrets``: every place with its ``start`` and ``end`` in characters (end excluded) and its ``kind``.

    Kinds are those of ``FORMS`` and ``random``; a string can be of several.
    Places are sorted by start, then in that order of kinds.  ``secrets``
    replaces an input column of that name.  A null text is an empty one and
    has no places; each row is scanned for itself, so repeated rows give the
    same places, though they count as often as they come when cuts are set.
    """
    cuts = random_cuts(docs, text, false_share)
    out = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    named = given(F.lower("text"), lambda t: reduce(or_, [F.contains(t, F.lit(word)) for word in ASSIGNED]))
    kinds = []
    for number, (kind, pattern, group, least) in enumerate(FORMS):
        out = matches(out, "text", pattern, group, kind, named if kind == "assign" else None)
        long = F.filter(kind, lambda m: F.char_length(m["value"]) >= least)
        kinds.append(F.transform(long, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))))
    out = _tested(out, "text", "random")
    if cuts:
        known = F.create_map(*[F.lit(x) for pair in cuts.items() for x in pair])
        random = F.filter("random", lambda m: F.coalesce(m["step"] >= F.try_element_at(known, m["group"]), F.lit(False)))
        kinds.append(F.transform(random, lambda m: F.struct(m["start"].alias("start"), F.lit(len(FORMS)).alias("order"), m["end"].alias("end"), F.lit("random").alias("kind"))))
    places = F.transform(F.array_sort(F.concat(*kinds)), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["kind"].alias("kind")))
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "secrets"]
    return out.select(*kept, places.alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each form every document holds, and where."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda places: F.array_join(F.transform(places, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])), ",")
    return found.select("doc_id", *[count(kind) for kind, *_ in FORMS],
                        F.sha2(listed(F.filter("secrets", lambda m: m["kind"] != "random")), 256).alias("base_sha256"), listed("secrets").alias("spans"))
