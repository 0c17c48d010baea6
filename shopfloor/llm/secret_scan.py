"""Secrets in texts: known forms, and strings that look random.

Three patterns find assignments such as ``token = "..."``, access keys and long
hexadecimal numbers. Beyond these, every unbroken run of encoding characters is
tested for randomness: its encoding is inferred from its characters, then
chi-squared tests compare its symbols, and its vowels, capitals and digits, with an
even spread of the alphabet, a runs test the changes between the alphabet's halves,
and a serial correlation test its neighbours.

Few long words are random, and short ones pass such tests more easily. So the
p-value that a run must reach is set for each class of lengths from all runs of the
corpus: true random strings have evenly spread p-values, which tells how many there
are, and what exceeds that number are false discoveries. Their share must stay small
among the runs of the class, or among those of the class and its neighbours, so a
random string of a rare length is reported too.

Only built-in functions run on the texts, and time grows with a text's length, however
many hits it has. Null text counts as empty. Rows that repeat are answered alike. An
empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.documents import read_documents
from shopfloor.sources.sinks import ensure_checkpoint_dir

#: Kinds in the order in which spans that start together are listed: pattern, and the
#: group whose length counts with the characters it needs.
KINDS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Runs that are tested for randomness: 20 characters or more with the padding at their
#: end. Any other equals sign parts two runs, so the value in NAME=value is one itself.
_PADDING = r"={1,6}(?![A-Za-z0-9+/_=-])"
RUN = rf"[A-Za-z0-9+/_-]{{20,}}(?:{_PADDING})?|(?=[A-Za-z0-9+/_=-]{{20}})[A-Za-z0-9+/_-]{{14,19}}{_PADDING}"
#: Encodings from the narrowest on: what a run in it looks like, its symbols in order, and
#: kinds of symbols that words use unevenly, with the number of symbols in each.
ENCODINGS = [
    (r"^[0-9a-f]+$|^[0-9A-F]+$", "0123456789abcdef", {"[0-9]": 10, "[a-fA-F]": 6}),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", {"[AEIOU]": 5, "[B-DF-HJ-NP-TV-Z]": 21, "[2-7]": 6}),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
     {"[aeiou]": 5, "[b-df-hj-np-tv-z]": 21, "[A-Z]": 26, "[0-9+/_-]": 12}),
]
#: Share of false discoveries allowed, p-value bins, the bin from which on runs count as
#: random, and classes of lengths (each half as long again as the one before, the last open).
FALSE_SHARE, BINS, RANDOM_FROM, LENGTH_CLASSES = 0.05, 100, 20, 12
#: Hits that are folded together; their lists are joined at the end.
BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The states that ``step(state, item)`` goes through, one for each item.

    An array grows by being copied, so the states are gathered block by block."""
    def fold(values: Column, state: Column, step, states: Column) -> Column:
        return F.aggregate(values, F.struct(state.alias("now"), states.alias("all")), step)

    def one(so_far: Column, item: Column) -> Column:
        return _bound(step(so_far["now"], item), lambda now: F.struct(
            now.alias("now"), F.concat(so_far["all"], F.array(now)).alias("all")))

    def block(so_far: Column, part: Column) -> Column:
        return _bound(fold(part, so_far["now"], one, F.slice(F.array(start), 1, 0)), lambda x: F.struct(
            x["now"].alias("now"), F.concat(so_far["all"], F.array(x["all"])).alias("all")))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                         lambda i: F.slice(items, i * BLOCK + 1, BLOCK))
    return F.flatten(fold(blocks, start, block, F.slice(F.array(F.array(start)), 1, 0))["all"])


def find_spans(text: Column, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Leftmost non-overlapping matches as an array of ``start``, ``end`` (code points,
    end exclusive) and ``value``; those whose ``group`` is shorter than ``least`` drop out.

    Each step matches the text before a hit together with the hit, and the last one
    the rest of the text, so the lengths add up to positions.
    """
    steps = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    parts = F.arrays_zip(F.regexp_extract_all(text, steps, F.lit(1)).alias("before"),
                         F.regexp_extract_all(text, steps, F.lit(2)).alias("value"),
                         F.regexp_extract_all(text, steps, F.lit(2 + group)).alias("part"))
    spans = _bound(parts, lambda found: F.zip_with(
        found, running(found, F.lit(0).cast("long"), lambda at, x: at + F.length(x["before"]) + F.length(x["value"])),
        lambda x, end: F.struct((end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
                                x["part"].alias("part"))))
    return F.when(text.rlike(pattern), F.filter(spans, lambda x: F.length(x["part"]) >= least)).otherwise(
        F.array().cast("array<struct<start:bigint,end:bigint,value:string,part:string>>"))


def outside(spans: Column, others: Column) -> Column:
    """Those ``spans`` that share no character with any of the ``others``, which have the same fields."""
    def clear(both: Column) -> Column:
        reach = running(both, F.lit(0).cast("long"), lambda end, x: F.when(x["own"], end).otherwise(F.greatest(end, x["end"])))
        ahead = F.reverse(running(F.reverse(both), F.lit(1 << 62), lambda start, x: F.when(x["own"], start).otherwise(x["start"])))
        free = F.zip_with(F.arrays_zip(both.alias("x"), reach.alias("reach")), ahead, lambda x, start: F.when(
            x["x"]["own"] & (x["reach"] <= x["x"]["start"]) & (start >= x["x"]["end"]), x["x"]["span"]))
        return F.filter(free, lambda x: x.isNotNull())

    # others come first where both start together, as false sorts before true
    marked = lambda own: lambda x: F.struct(x["start"].alias("start"), F.lit(own).alias("own"), x["end"].alias("end"),
                                            x.alias("span"))
    both = F.array_sort(F.concat(F.transform(others, marked(False)), F.transform(spans, marked(True))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(_bound(both, clear))


def _above(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, by a logistic curve."""
    z = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(run: Column) -> Column:
    """The p-value of a run of characters under even random symbols of its encoding."""
    def tests(codes: Column, k: int, kinds: dict[str, int]) -> Column:
        n = F.size(codes).cast("double")
        next_codes = F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0)))
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        same = total(F.transform(F.sequence(F.lit(1), F.lit(k)),
                                 lambda s: F.pow(F.size(F.filter(codes, lambda c: c == s)).cast("double"), F.lit(2.0))))
        even = _above((k / n * same - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n)))
        # the cube root of a chi-squared value is nearly normal even for few kinds
        free, uneven = len(kinds) - 1, -n
        for kind, size in kinds.items():
            uneven = uneven + F.pow(F.regexp_count(run, F.lit(kind)).cast("double"), F.lit(2.0)) * k / size / n
        spread_of_kinds = _above((F.pow(F.greatest(uneven, F.lit(0.0)) / free, F.lit(1 / 3)) - 1 + 2 / (9 * free))
                                 / (2 / (9 * free)) ** 0.5)
        pairs = F.arrays_zip(F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))).alias("a"), next_codes.alias("b"))
        changes = total(F.transform(pairs, lambda x: ((x["a"] > k // 2) != (x["b"] > k // 2)).cast("double")))
        runs = 2 * _above(F.abs(changes - (n - 1) / 2) / F.sqrt((n - 1) / 4))
        middle, spread = (k + 1) / 2, (k * k - 1) / 12
        together = total(F.transform(pairs, lambda x: (x["a"] - middle) * (x["b"] - middle)))
        serial = 2 * _above(F.abs(together) / spread / F.sqrt(n - 1))
        return 1 - F.pow(1 - F.least(even, spread_of_kinds, runs, serial, F.lit(1.0)), F.lit(4.0))

    def in_encoding(symbols: str, kinds: dict[str, int]) -> Column:
        chars = F.split(F.translate(F.lower(run) if symbols[-1] == "f" else run, "-_=", "+/"), "")
        return _bound(F.transform(chars, lambda c: F.instr(F.lit(symbols), c)), lambda codes: tests(codes, len(symbols), kinds))

    found = None
    for looks, symbols, kinds in reversed(ENCODINGS):
        p = in_encoding(symbols, kinds)
        found = p if found is None else F.when(run.rlike(looks), p).otherwise(found)
    return found


def discovery_limits(runs: DataFrame) -> dict[int, int]:
    """For each class of lengths (``kind``), the lowest p-value ``bin`` from which on at most
    ``FALSE_SHARE`` of the runs aren't random, in the class or together with its neighbours."""
    counts: dict[int, Counter[int]] = {}
    for x in runs.groupBy("kind", "bin").agg(F.count(F.lit(1)).alias("n")).collect():  # classes times bins at most
        counts.setdefault(x.kind, Counter())[x.bin] = x.n

    def lowest(own: Counter[int]) -> int:
        upward = lambda least: sum(n for bin, n in own.items() if bin >= least)
        random = upward(RANDOM_FROM) / (BINS - RANDOM_FROM)
        return next((b for b in range(1, BINS) if (1 - FALSE_SHARE) * upward(b) <= random * (BINS - b) + 1e-9), BINS)

    near = lambda kind: sum((counts.get(k, Counter()) for k in (kind - 1, kind, kind + 1)), Counter())
    return {kind: min(lowest(own), lowest(near(kind))) for kind, own in counts.items()}


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, in order."""
    names = F.array(*[F.lit(x) for x in [*KINDS, "random"]])
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: the number of spans of each kind (``n_assign``, ``n_access``,
    ``n_hex``), ``base_sha256`` of these spans, and all ``spans``, those of random strings
    outside them too. Each span is listed as kind:start:end."""
    ensure_checkpoint_dir(docs.sparkSession)
    kind_of = lambda x: F.least(F.floor(F.log(1.5, (x["end"] - x["start"]) / 20)), F.lit(LENGTH_CLASSES)).cast("int")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", *[find_spans(F.col("text"), *how).alias(kind) for kind, how in KINDS.items()],
                         find_spans(F.col("text"), RUN).alias("runs"))
    place = lambda kind: lambda x: F.struct(x["start"].alias("start"), F.lit(kind).alias("kind"), x["end"].alias("end"))
    base = F.concat(*[F.transform(kind, place(i)) for i, kind in enumerate(KINDS)])
    tested = found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS], base.alias("base"),
                          F.transform("runs", lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                                 F.least(F.floor(randomness(x["value"]) * BINS), F.lit(BINS - 1))
                                                                 .cast("int").alias("bin"))).alias("runs")).checkpoint()
    limits = discovery_limits(tested.select(F.explode("runs").alias("x")).select(kind_of(F.col("x")).alias("kind"), F.col("x.bin").alias("bin")))
    limit = F.array(*[F.lit(limits.get(i, BINS)) for i in range(LENGTH_CLASSES + 1)])

    likely = F.filter("runs", lambda x: x["bin"] >= F.get(limit, kind_of(x)))
    random = outside(F.transform(likely, place(len(KINDS))), F.col("base"))
    return tested.select("doc_id", *[f"n_{kind}" for kind in KINDS], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                         _listed(F.concat("base", random)).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``scan_secrets`` of the documents table."""
    return scan_secrets(read_documents(spark, tables_dir))
