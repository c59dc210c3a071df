"""Encode texts to token ids and back, remembering the ids of text that documents share.

A rolling hash over the last bytes cuts each text into chunks, so equal passages fall into
equal chunks wherever they stand.  A chunk that comes again is remembered.  Where two chunks
meet, the words at the end of the first are encoded again together with the second, until
a word ends where the second chunk's own encoding also has an end; from there its ids hold.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm.bpe import Merges, WordMemo, read_vocabulary
from rfmlens.llm.tables import read_table, release_memory, with_fields

#: A chunk ends where the rolling hash of WINDOW characters has this many zero bits, so
#: chunks hold about 2 ** CUT_BITS characters.
CUT_BITS, WINDOW = 10, 16
#: Characters of chunks that a task remembers, and chunks that it knows to have met.
MEMO_CHARS, MET_CHUNKS = 32 << 20, 1 << 18
#: Values of a batch that a task holds as Python objects at once.
SLICE = 256


def cuts(text: str) -> list[int]:
    """Content-defined cut points of a text, 0 and its length included."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) <= WINDOW:
        return [0, len(codes)]
    rolled = codes
    for step in (1, 2, 4, 8):  # windows of 2, 4, 8 and 16 characters
        rolled = rolled[:-step] * np.uint32(0x9E3779B1 + 2 * step) + rolled[step:]
        rolled = rolled ^ (rolled >> np.uint32(15))
    ends = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + WINDOW
    return [0, *ends[ends < len(codes)].tolist(), len(codes)]


class Pieces:
    """The bytes that each token id of a vocabulary stands for."""

    def __init__(self, merges: Merges) -> None:
        pieces = [merges.bytes.get(i, b"") for i in range(max(merges.bytes) + 1)]
        self._sizes = np.array([len(p) for p in pieces], np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._bytes = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 bytes that the ids stand for."""
        tokens = np.frombuffer(ids, np.uint32)
        sizes = self._sizes[tokens]
        first = np.cumsum(sizes) - sizes
        return self._bytes[np.repeat(self._starts[tokens] - first, sizes) + np.arange(sizes.sum())].tobytes()


class Codec:
    """Encodes by one vocabulary and remembers words and chunks."""

    def __init__(self, vocabulary: str) -> None:
        self.merges = Merges(vocabulary)
        self.ids = WordMemo(self._word)
        self._chunks: dict[str, tuple[bytes, str]] = {}
        self._met: set[int] = set()
        self._held = 0

    def _word(self, word: str) -> bytes:
        return np.array([s for s in self.merges.merge(word)[0] if s >= 0], np.uint32).tobytes()

    def _chunk(self, text: str) -> tuple[bytes, str]:
        """Ids of a chunk's settled words, and its end, whose words the next text may change.

        How a word ends depends on two characters after it at most.
        """
        if text in self._chunks:
            return self._chunks[text]
        words, end = self.merges.words(text), 0
        while words and end < 2:
            end += len(words.pop())
        found = b"".join(map(self.ids.__getitem__, words)), text[len(text) - end:]
        if hash(text) in self._met:
            if self._held > MEMO_CHARS:
                self._chunks.clear()
                self._held = 0
            self._chunks[text] = found
            self._held += len(text)
        else:  # most chunks never come again
            if len(self._met) >= MET_CHUNKS:
                self._met.clear()
            self._met.add(hash(text))
        return found

    def _join(self, tail: str, chunk: str) -> tuple[list[bytes], str]:
        """Ids of ``tail`` and ``chunk`` read as one text, and the new unsettled end."""
        ids, end = self._chunk(chunk)
        settled = len(chunk) - len(end)
        reach = 64
        while tail and reach < settled:
            # Ends of words in the chunk alone and after the tail, as far as both are certain.
            alone, joined = self.merges.words(chunk[:reach]), self.merges.words(tail + chunk[:reach])
            own, skipped = 0, 0
            at, out = -len(tail), []
            own_words = iter(alone)
            for word in joined:
                if at + len(word) > reach - 2:
                    break
                at += len(word)
                out.append(self.ids[word])
                while own < at and (w := next(own_words, None)) is not None:
                    own += len(w)
                    skipped += len(self.ids[w])
                if at == own:
                    return [*out, ids[skipped:]], end
            reach *= 4
        if not tail:
            return [ids], end
        ids, end = self._chunk(tail + chunk)
        return [ids], end

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        for part in self.merges.special.split(text):
            if part in self.merges.specials:
                out.append(np.uint32(self.merges.specials[part]).tobytes())
                continue
            at, tail = cuts(part), ""
            for a, b in zip(at, at[1:]):
                ids, tail = self._join(tail, part[a:b])
                out += ids
            out += map(self.ids.__getitem__, self.merges.words(tail))
        return b"".join(out)


def _changed(batches: Iterator[pa.Array], change, kind: pa.DataType) -> Iterator[pa.Array]:
    """Every value changed, in small batches; at the end, unused memory goes back to the system."""
    for batch in batches:
        for at in range(0, max(1, len(batch)), SLICE):
            yield pa.array([change(v) for v in batch.slice(at, SLICE).to_pylist()], kind)
    release_memory()


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add token_ids for column text: little-endian unsigned 32-bit integers in a binary column.

    ``vocabulary`` is the content of a byte-level vocabulary file.  A special token's string
    inside a text becomes its id; none are added around it.  A null text counts as empty.
    All other columns stay; one named token_ids is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from _changed(batches, Codec(sent.value).encode, pa.binary())
        release_memory()  # now also that of the codec

    return with_fields(docs, F.struct(ids(F.coalesce(F.col("text"), F.lit(""))).alias("token_ids")), ["token_ids"])


def decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add decoded, the text that column token_ids stands for; broken UTF-8 becomes U+FFFD.

    A null token_ids gives an empty text.  One column named decoded is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Pieces(Merges(vocabulary)))

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _changed(batches, lambda ids: sent.value.decode(ids).decode("utf-8", "replace"), pa.string())

    return with_fields(docs, F.struct(texts(F.coalesce(F.col("token_ids"), F.lit(b""))).alias("decoded")), ["decoded"])


def encoding_report(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: doc_id, its number of tokens, and digests of the ids and of the decoded text."""
    return decode(encode(docs.select("doc_id", "text"), vocabulary), vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2(F.col("token_ids"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
    )


def document_encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoding report of every document, by the 50k byte-level vocabulary."""
    return encoding_report(read_table(spark, tables_dir, "documents"), read_vocabulary("byte_bpe_50k.json"))
