"""Tell the language of a text: first its family, then the language within the family.

Both levels use linear support vector machines, one for each pair of classes, over the
frequencies of hashed three-byte sequences.  They learn from a bounded sample of labelled
documents; each machine trains in a task of its own.  Predicting only adds up weights.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.tables import read_table, release_memory, text_bytes, with_fields

#: Languages by family.  A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
FEATURES = 1 << 13
UNKNOWN = "und"
#: The margin of a class without rivals.
CERTAIN = 9.0
_PIECE = 1 << 20
#: A feature's number and its frequency in a text, as they are sent to the tasks that learn.
_FREQUENCY = np.dtype([("feature", np.uint16), ("frequency", np.float32)])
#: Texts that are copied at once, and features.
_ROWS, _COLUMNS = 128, 1024


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages, and weights and bias by pair of classes.

    Classes are languages, or families named with a leading "family:".  A positive margin
    speaks for the first class of the pair.
    """

    languages: list[str]
    machines: dict[tuple[str, str], tuple[np.ndarray, float]]


def _family(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def _features(data: bytes) -> np.ndarray:
    """The hashed three-byte sequence at each byte, without ASCII case; the end counts as spaces."""
    b = np.frombuffer(data.lower() + b"  ", np.uint8).astype(np.uint32)
    mixed = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35)
    return (mixed >> np.uint32(32 - 13)).astype(np.intp)


def _sums(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The mean weight of every text's features, one column for each row of ``weights``."""
    sums = np.zeros((len(texts), len(weights)))
    group: list[tuple[int, bytes]] = []

    def flush() -> None:
        found = _features(b"".join(piece for _, piece in group))
        ends = np.cumsum([len(piece) for _, piece in group])
        # Every other sum is that of the two bytes after a piece, which don't count.
        edges = np.column_stack([np.append(0, ends[:-1]), ends - 2]).ravel()
        owners = [i for i, _ in group]
        for k, row in enumerate(weights):
            np.add.at(sums[:, k], owners, np.add.reduceat(row[found], edges)[::2])
        group.clear()

    held = 0
    for i, text in enumerate(texts):
        for a in range(0, len(text), _PIECE):
            # Two more bytes complete the last sequences: the text's next ones, or spaces at its end.
            group.append((i, text[a:a + _PIECE + 2].ljust(min(_PIECE, len(text) - a) + 2)))
            held += len(group[-1][1])
            if held >= _PIECE:
                flush()
                held = 0
    if group:
        flush()
    return sums / np.maximum(1, [[len(t)] for t in texts])


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, rounds: int = 60) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear machine with squared hinge loss, by dual coordinate descent."""
    parts = range(0, max(1, len(x)), _ROWS)  # here and below, so that x is never copied whole
    scale = 1 / max(1e-9, float(np.concatenate([np.linalg.norm(x[a:a + _ROWS], axis=1) for a in parts]).mean()))
    kernel = x @ x.T
    kernel *= scale**2
    kernel += 1
    alpha, margins = np.zeros(len(y)), np.zeros(len(y))
    order = np.random.default_rng(0)
    costs = cost * len(y) / (2 * np.where(y > 0, max(1, (y > 0).sum()), max(1, (y < 0).sum())))
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            slope = y[i] * margins[i] - 1 + alpha[i] / (2 * costs[i])
            new = max(0.0, alpha[i] - slope / (kernel[i, i] + 1 / (2 * costs[i])))
            if new != alpha[i]:
                margins += (new - alpha[i]) * y[i] * kernel[i]
                alpha[i] = new
    signed = alpha * y
    weights = np.concatenate([x[:, a:a + _COLUMNS].T @ signed for a in range(0, x.shape[1], _COLUMNS)])
    return weights * scale**2, float(signed.sum())


def _frequencies(text: bytes) -> bytes:
    """The features that a text has, each with its frequency."""
    counts = np.bincount(_features(text), minlength=FEATURES)
    found = np.flatnonzero(counts)
    held = np.empty(len(found), _FREQUENCY)
    held["feature"], held["frequency"] = found, counts[found] / max(1, len(text))
    return held.tobytes()


def _train(texts: pa.ChunkedArray, side: np.ndarray) -> tuple[np.ndarray, float]:
    """The machine that tells texts of side 1 from those of side -1, by their frequencies."""
    x = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(x, texts):
        held = np.frombuffer(text.as_buffer(), _FREQUENCY)
        row[held["feature"]] = held["frequency"]
    return _machine(x, side)


def learn(labelled: DataFrame, sample_per_language: int = 400) -> LanguageModel:
    """A model of the languages in columns doc_id, text and lang.

    About ``sample_per_language`` whole texts of each language are used, chosen by a hash of
    doc_id.  Rows without doc_id, text or lang are left out.
    """
    usable = labelled.where("doc_id is not null and text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    families = {lang: f"family:{_family(lang)}" for lang in sizes}
    pairs = [*combinations(sorted(set(families.values())), 2)]
    pairs += [p for p in combinations(sorted(sizes), 2) if families[p[0]] == families[p[1]]]
    if not pairs:
        return LanguageModel(sorted(sizes), {})
    roles = [(lang, k, side) for lang in sizes for k, p in enumerate(pairs) for side, c in ((1, p[0]), (-1, p[1])) if c in (lang, families[lang])]
    shares = [(lang, min(1.0, sample_per_language / n)) for lang, n in sizes.items()]
    spark = labelled.sparkSession

    @F.arrow_udf("binary")
    def frequencies(texts: pa.Array) -> pa.Array:
        return pa.array([_frequencies(t.as_py()) for t in texts], pa.binary())

    def train(table: pa.Table) -> pa.Table:
        weights, bias = _train(table["x"], table["side"].to_numpy().astype(float))
        release_memory()  # that of the texts' frequencies
        return pa.table({"pair": table["pair"][:1], "weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()), "bias": [bias]})

    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("share") * 1_000_000
    sample = (
        usable.join(F.broadcast(spark.createDataFrame(shares, "lang string, share double")), "lang")
        .where(chosen)
        .select("lang", frequencies(text_bytes()).alias("x"))
        .join(F.broadcast(spark.createDataFrame(roles, "lang string, pair int, side int")), "lang")
    )
    trained = sample.groupBy("pair").applyInArrow(train, "pair int, weights binary, bias double").collect()
    machines = {pairs[r["pair"]]: (np.frombuffer(r["weights"], np.float32), r["bias"]) for r in trained}
    return LanguageModel(sorted(sizes), machines)


def _winners(classes: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text the class that wins most pairs (then by margin), and its least margin."""
    points, least = np.zeros((len(classes), n)), np.full((len(classes), n), CERTAIN)
    for (i, a), (j, b) in combinations(enumerate(classes), 2):
        m = margins.get((a, b), np.zeros(n))
        for k, own in ((i, m), (j, -m)):
            points[k] += (own > 0) + 1e-3 * np.tanh(own)
            least[k] = np.minimum(least[k], own)
    best = points.argmax(axis=0)
    return best, least[best, np.arange(n)]


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1, the certainty of the closest decision) for column text.

    A text that is null or has no letter gets "und" and 0, and so does every text if nothing
    was learned.  All other columns stay; those named like a result are replaced.
    """
    languages, machines = model.languages, model.machines
    families = sorted({f"family:{_family(lang)}" for lang in languages})
    members = [[lang for lang in languages if f"family:{_family(lang)}" == f] for f in families]
    names = list(machines)
    sent = docs.sparkSession.sparkContext.broadcast(
        (np.array([machines[p][0] for p in names], np.float32).reshape(len(names), FEATURES), np.array([machines[p][1] for p in names]))
    )
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        weights, bias = sent.value
        parts = [_sums(texts.slice(a, _ROWS).to_pylist(), weights) for a in range(0, len(texts), _ROWS)]
        found = np.concatenate([np.zeros((0, len(weights))), *parts]) + bias
        release_memory()  # that of the texts
        margins = {p: found[:, k] for k, p in enumerate(names)}
        family, certain = _winners(families, margins, len(found))
        choice = np.full(len(found), UNKNOWN, object)
        for k, own in enumerate(members):
            best, least = _winners(own, margins, len(found))
            here = family == k
            choice[here] = np.array(own, object)[best[here]]
            certain[here] = np.minimum(certain, least)[here]
        score = 1 / (1 + np.exp(-2 * certain))
        return pa.StructArray.from_arrays([pa.array(choice, pa.string()), pa.array(score)], fields=list(kind))

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not languages:
        return with_fields(docs, unknown, ["lang_pred", "score"])
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return with_fields(docs, F.when(lettered, predicted(text_bytes())).otherwise(unknown), ["lang_pred", "score"])


def held_out(doc_id: str = "doc_id"):
    """Whether a document is one of the fifth that nothing is learned from; true without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def identify_documents(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``docs`` with lang_pred and score, learned from the ``labelled`` documents not held out."""
    return identify(docs, learn(labelled.select("doc_id", "text", "lang").where(~held_out())))


def document_language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document and whether it was kept out of training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify_documents(docs, docs).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
