"""Find passwords, keys and other secrets in texts, with their places.

Known forms are found by patterns.  Beyond these, a long string of letters, digits and
signs counts as a secret if some window of it is as mixed as random characters are: its
Shannon entropy is kept up to date from the counts of the characters that enter and leave.
Strings on the allow list, such as plain words and numbers, are not looked at.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.tables import bound, read_table, with_fields

#: kind: (pattern, group that must be long, its least length, quick test of a text)
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12, r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}"""),
    "access": (r"AKIA[A-Z0-9]+", 0, 18, r"AKIA[A-Z0-9]{14}"),
    "hex": (r"[0-9a-f]+", 0, 16, r"[0-9a-f]{16}"),
}
KINDS = [*PATTERNS, "entropy"]
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Candidates that are never secrets: without digits or without letters, and placeholders.
ALLOWED = [r"^[^0-9]*$", r"^[^A-Za-z]*$", r"(?i)example|placeholder|(.)\1{5}", r"^[A-Za-z/_=+-]*[0-9]{0,8}$"]
WINDOW = 20
#: Character classes, narrowest first: (pattern of the whole string, least bits in a window).
CLASSES = [(r"^[0-9a-fA-F]+$", 3.0), (r"^[A-Za-z0-9]+$", 3.6), (r"^.*$", 3.8)]
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"
_BLOCK = 128


def _scan(items: Column, weight: Callable, join: Callable, keep: Callable, span: Callable) -> Column:
    """Spans of the items that ``keep(before, item)`` takes, ``before`` joining all earlier weights.

    An array that grows over all items would be copied for each of them.  So the items are taken
    in blocks, each of which starts from the joined weights of the blocks before it.
    """

    def add(state: Column, item: Column) -> Column:
        before, spans = state["before"], state["spans"]
        held = F.when(keep(before, item), F.array_append(spans, span(before, item))).otherwise(spans)
        return F.struct(join(before, weight(item)).alias("before"), held.alias("spans"))

    def over(blocks: Column) -> Column:
        def found(weights: Column) -> Column:
            def one(block: Column, i: Column) -> Column:
                before = F.aggregate(F.slice(weights, F.lit(1), i), F.lit(0), join)
                start = F.struct(before.alias("before"), F.array().cast(_SPANS).alias("spans"))
                return F.aggregate(block, start, add, lambda state: state["spans"])

            return F.flatten(F.transform(blocks, one))

        return bound(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, item: join(total, weight(item)))), found)

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(_BLOCK))
        return bound(F.transform(starts, lambda at: F.slice(whole, at, F.lit(_BLOCK))), over)

    return bound(items, cut)


def _spans(text: Column, kind: int, pattern: str, group: int, least: int, guard: str) -> Column:
    """Places of the pattern's matches, leftmost first without overlap, whose group is long enough.

    Splitting at the matches gives what stands between them, and so their places.  Texts
    without ``guard`` have no such match and are passed over quickly.
    """
    between, whole = F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.zip_with(F.slice(between, 1, F.size(whole)), F.arrays_zip(whole.alias("whole"), values.alias("value")), lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m["whole"]).alias("size"), m["value"].alias("value")))

    def span(at: Column, m: Column) -> Column:
        start = at + m["gap"]
        return F.struct(start.alias("start"), (start + m["size"]).alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))

    found = _scan(sizes, lambda m: m["gap"] + m["size"], lambda a, b: a + b, lambda at, m: F.length(m["value"]) >= least, span)
    return F.when(text.rlike(guard), found).otherwise(F.array().cast(_SPANS))


def _window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits, of any WINDOW consecutive characters.

    The string is cut into characters once, each as its place in the alphabet: finding one
    character in a string takes longer the further back it stands.
    """
    share = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state: Column, move: Column) -> Column:
        came, left = move["came"], F.coalesce(move["left"], F.lit(0))
        n, m = state["counts"][came - 1], F.when(left > 0, state["counts"][F.greatest(left, F.lit(1)) - 1]).otherwise(F.lit(0))
        moved = share(n + 1) - share(n) + share(m - 1) - share(m)
        total = state["total"] + F.when(came == left, F.lit(0.0)).otherwise(moved)
        counts = F.transform(state["counts"], lambda c, i: c + (i == came - 1).cast("int") - (i == left - 1).cast("int"))
        bits = F.when(state["at"] >= WINDOW, math.log2(WINDOW) - total / WINDOW).otherwise(F.lit(0.0))
        return F.struct((state["at"] + 1).alias("at"), counts.alias("counts"), total.alias("total"), F.greatest(state["best"], bits).alias("best"))

    def highest(codes: Column) -> Column:
        leaving = F.concat(F.array_repeat(F.lit(0), WINDOW), F.slice(codes, 1, F.greatest(F.size(codes) - WINDOW, F.lit(0))))
        moves = F.zip_with(codes, leaving, lambda came, left: F.struct(came.alias("came"), left.alias("left")))
        start = F.struct(F.lit(1).alias("at"), F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
        return F.aggregate(F.filter(moves, lambda move: move["came"].isNotNull()), start, step, lambda state: state["best"])

    return bound(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c)), highest)


def _outside(known: Column, candidates: Column) -> Column:
    """The candidates that overlap no known span.

    Among all spans by start, such a candidate begins behind the end of every earlier known one
    and ends before the next span begins; candidates never overlap each other.
    """

    def beside(spans: Column) -> Column:
        following = F.slice(spans, F.lit(2), F.size(spans))
        return F.zip_with(spans, following, lambda s, after: F.struct(s.alias("own"), after["start"].alias("next")))

    def free(reach: Column, s: Column) -> Column:
        return (s["own"]["kind"] == len(PATTERNS)) & (s["own"]["start"] >= reach) & F.coalesce(s["next"] >= s["own"]["end"], F.lit(True))

    reached = lambda s: F.when(s["own"]["kind"] < len(PATTERNS), s["own"]["end"]).otherwise(F.lit(0))
    return _scan(bound(F.array_sort(F.concat(known, candidates)), beside), reached, lambda a, b: F.greatest(a, b), free, lambda reach, s: s["own"])


def _random(span: Column) -> Column:
    """Whether a candidate is not allowed and has a window as mixed as its character class asks."""
    value, least = span["value"], F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return F.when(allowed, F.lit(False)).otherwise(_window_entropy(value) >= least)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add secrets for column text: structs of start, end, kind and value, by start, then kind.

    Places count characters from 0, the end exclusive; ``kind`` is a position in KINDS and
    ``value`` the secret itself.  A string inside a known form is not reported again.  A
    null text counts as empty.  All other columns stay; one named secrets is replaced.
    """

    def scan(text: Column) -> Column:
        known = F.concat(*[_spans(text, k, *PATTERNS[kind]) for k, kind in enumerate(PATTERNS)])
        candidates = _spans(text, len(PATTERNS), CANDIDATE, 0, WINDOW, CANDIDATE)

        def merge(base: Column) -> Column:
            return F.array_sort(F.concat(base, F.filter(_outside(base, candidates), _random)))

        return bound(known, merge)

    return with_fields(docs, F.struct(bound(F.coalesce(F.col("text"), F.lit("")), scan).alias("secrets")), ["secrets"])


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the secrets of each known form and the places of all secrets."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] < len(PATTERNS))
    count = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(PATTERNS)],
        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
    )
