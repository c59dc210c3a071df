"""Group words that differ by one letter, and lead rare spellings to the common one.

Two words are near if one inserted, deleted or replaced letter turns one into the other.  Near
words are found by composing automata: the minimal acceptor of the words, a transducer that
changes exactly one letter, and the acceptor again.  Every path through the composition is
a pair of near words.

The composition is cut into parts that start from states of their own.  Where the words first
differ, everything before is equal, and so is everything after.  A part holds the words that
can first differ in one stretch of positions and that agree outside of it, so equal words
meet in one task and each pair is found in exactly one part.  A part with too many words is
halved along its stretch until each half is small enough.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.tables import release_memory, text_bytes
from rfmlens.session import materialize

#: Most words in a part that can still be halved, and words that one task holds on average.
PART_WORDS, TASK_WORDS = 1 << 13, 1 << 15
#: Distinct words that a task counts before it passes them on, and texts that it reads at once.
COUNTED, SLICE = 200_000, 256
_END = "\0"


def word_counts(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Columns word and n: the runs of Latin letters in column text and how often they occur.

    Letters are A-Z, a-z and U+00C0 to U+00FF; only A-Z are lower-cased.  Null texts have none.
    """
    runs = re.compile("[a-zÀ-ÿ]{%d,}" % min_length)

    def counted(batches):
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.record_batch([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for at in range(0, len(batch), SLICE):
                for text in batch["text"].slice(at, SLICE).to_pylist():
                    found.update(runs.findall(text.lower().decode("utf-8", "replace")))
                if len(found) > COUNTED:
                    yield rows()
        yield rows()
        release_memory()

    words = docs.select(text_bytes().alias("text")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """Minimal acceptors of several word lists, which share all equal states.

    States are numbered so that each comes after those it leads to.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter: next state, words before it
        self.sizes: list[int] = []  # words accepted from here
        self._known: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self._known:
            size, placed = int(final), {}
            for letter, to in arcs:
                placed[letter] = to, size
                size += self.sizes[to]
            self._known[key] = len(self.arcs)
            self.arcs.append(placed)
            self.sizes.append(size)
        return self._known[key]

    def add(self, words: list[str]) -> int:
        """The initial state for these words, which are sorted and distinct."""
        path: list[tuple[bool, list]] = [(False, [])]  # states of the last word, still open
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = self._state(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = 0
            while shared < min(len(word), len(last)) and word[shared] == last[shared]:
                shared += 1
            close(shared)
            path += [(False, []) for _ in word[shared:]]
            path[-1] = (True, path[-1][1])
            last = word
        close(0)
        return self._state(*path[0])

    def _shared(self, a: int, b: int, at_a: int, at_b: int, out: list[tuple[int, int]]) -> None:
        """Add the places of all words that both states accept."""
        open_pairs = [(a, b, at_a, at_b)]
        while open_pairs:
            a, b, at_a, at_b = open_pairs.pop()
            if a == b:
                out += zip(range(at_a, at_a + self.sizes[a]), range(at_b, at_b + self.sizes[b]))
                continue
            arcs_a, arcs_b = self.arcs[a], self.arcs[b]
            if self._final(a) and self._final(b):
                out.append((at_a, at_b))
            for letter in arcs_a.keys() & arcs_b.keys():
                (to_a, skip_a), (to_b, skip_b) = arcs_a[letter], arcs_b[letter]
                open_pairs.append((to_a, to_b, at_a + skip_a, at_b + skip_b))

    def _final(self, state: int) -> bool:
        return next((skip for _, skip in self.arcs[state].values()), 1) == 1

    def near(self) -> list[list[tuple[int, int]]]:
        """For each state, the places of words it accepts that are one change apart.

        A letter too many at the very end is not looked for; an end mark makes it an inner one.
        """
        found: list[list[tuple[int, int]]] = []
        for arcs in self.arcs:
            own: list[tuple[int, int]] = []
            for to, skip in arcs.values():
                if not skip and not own:
                    own = found[to]
                elif found[to]:
                    own = own + [(a + skip, b + skip) for a, b in found[to]]
            if len(arcs) > 1:
                own = list(own)
                for (a, skip_a), (b, skip_b) in combinations(arcs.values(), 2):
                    self._shared(a, b, skip_a, skip_b, own)
                for (_, (more, skip)), (letter, (rest, skip_rest)) in permutations(arcs.items(), 2):
                    if letter in self.arcs[more]:
                        to, further = self.arcs[more][letter]
                        self._shared(to, rest, skip + further, skip_rest, own)
            found.append(own)
        return found


def _parts(words: DataFrame, min_length: int) -> DataFrame:
    """Words by the parts that they belong to: word, n, and m, low, high and key of the part.

    Words of a part have m or m + 1 letters and can first differ at positions low to high - 1.
    """
    sizes = words.select("word", "n", F.explode(F.sequence(F.length("word") - 1, F.length("word"))).alias("m"))

    def halved(rows: DataFrame) -> DataFrame:
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        ends = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
        rows = rows.select("word", "n", "m", F.explode(ends).alias("s")).select("word", "n", "m", "s.low", "s.high")
        after = F.greatest(F.lit(0), F.col("m") - F.col("high"))
        same = F.concat(F.substring(F.col("word"), F.lit(1), F.col("low")), F.lit(_END), F.expr("right(word, greatest(0, m - high))"))
        return rows.withColumn("key", F.concat_ws(",", "m", "low", "high", after, same))

    whole = sizes.where(F.col("m") >= min_length).withColumn("low", F.lit(0)).withColumn("high", F.col("m") + 1)
    rows, done = halved(whole), None
    while True:
        large = rows.where("high - low > 1").groupBy("key").count().where(F.col("count") > PART_WORDS).select("key")
        large = materialize(large)
        if large.isEmpty():
            return rows if done is None else done.unionByName(rows)
        # At most one key for every PART_WORDS rows.
        small = rows.join(F.broadcast(large), "key", "left_anti").select(rows.columns)
        done = small if done is None else done.unionByName(small)
        rows = materialize(halved(rows.join(F.broadcast(large), "key", "left_semi")))


def _near_in_parts(table: pa.Table) -> pa.Table:
    """For each word of the parts its number of near words and the most frequent one."""
    words, n = table["word"].to_pylist(), table["n"].to_numpy()
    m, low, high = (table[c].to_numpy() for c in ("m", "low", "high"))
    lengths = np.array([len(w) for w in words])
    keys = table["key"].to_pylist()
    order = sorted(range(len(words)), key=lambda i: (keys[i], words[i]))
    acceptor, starts, at = Acceptor(), [], 0
    while at < len(order):
        first, end = order[at], at + 1
        while end < len(order) and keys[order[end]] == keys[first]:
            end += 1
        if end - at > 1:
            a, after = int(low[first]), int(m[first] - high[first])
            if after < 0:
                inner = [words[i][a:] + _END for i in order[at:end]]
            else:
                inner = [words[i][a:lengths[i] - after] for i in order[at:end]]
            placed = sorted(range(end - at), key=inner.__getitem__)
            starts.append((acceptor.add([inner[k] for k in placed]), np.array(order[at:end])[placed]))
        at = end
    near, left, right = acceptor.near(), [], []
    for state, own in starts:
        if near[state]:
            pairs = own[np.array(near[state])]
            left.append(pairs[:, 0])
            right.append(pairs[:, 1])
    left, right = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (left, right))
    # Two words of m + 1 letters meet in the part of their own length too.
    once = np.minimum(lengths[left], lengths[right]) == m[left] if len(left) else left.astype(bool)
    left, right = np.append(left[once], right[once]), np.append(right[once], left[once])
    ranked = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])), np.int64)
    rank = np.empty(len(words), np.int64)
    rank[ranked] = np.arange(len(words))
    best = np.full(len(words), len(words))
    np.minimum.at(best, left, rank[right])
    count = np.bincount(left, minlength=len(words))
    has = np.flatnonzero(count)
    top = ranked[best[has]]
    return pa.table({
        "word": table["word"].take(pa.array(has)), "n_near": pa.array(count[has].astype(np.int64)),
        "form": table["word"].take(pa.array(top)), "form_n": pa.array(n[top].astype(np.int64)),
    })


def _roots(forms: DataFrame) -> DataFrame:
    """Columns word and root, the end of each word's chain of forms, for the words that have a form."""
    chains = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = materialize(chains.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        chains = longer.select("word", "root")
        if longer.where("further is not null").isEmpty():
            return chains


def spelling_variants(words: DataFrame, ratio: int = 10, min_length: int = 7) -> DataFrame:
    """Columns word, n, n_near, form, form_n and root for a table of distinct words and their counts n.

    n_near is the number of near words.  ``form`` is the most frequent near word (of equal ones
    the first in code-point order) if it is at least ``ratio`` times as frequent as the word,
    which must be over 1; else it is null.  ``root`` follows forms to the last one.  Words have
    ``min_length`` letters or more.
    """
    words = materialize(words.select("word", F.col("n").cast("long").alias("n")).where(F.length("word") >= min_length))
    parts = materialize(_parts(words, min_length))
    n_tasks = max(1, parts.count() // TASK_WORDS)
    dealt = parts.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(n_tasks)))
    near = dealt.groupBy("task").applyInArrow(_near_in_parts, "word string, n_near long, form string, form_n long")
    best = F.struct((-F.col("form_n")).alias("order"), F.col("form").alias("form"))
    near = near.select("word", F.lit(None).cast("long").alias("n"), "n_near", best.alias("best"))
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("struct<order:long,form:string>").alias("best"))
    found = near.unionByName(every).groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.order") >= ratio * F.col("n")
    found = materialize(found.select("word", "n", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")))
    rooted = found.join(_roots(found.where("form is not null")), "word", "left")
    return rooted.select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def document_spelling_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of column text."""
    return spelling_variants(word_counts(docs))
