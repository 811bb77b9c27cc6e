"""Byte-pair encoding of whole texts with reuse of what documents share.

Texts are cut into chunks where a rolling hash of the last bytes has a given
value, so equal passages are cut alike wherever they stand. A task encodes a
chunk it has met before by looking it up. A cut may fall inside a word: a
chunk's ids are kept only for the words that lie wholly within it, and at each
joint the pieces of the divided word are put together and encoded again, over
as many chunks as the word spans. What was met is forgotten with the task's end,
since idle workers share an executor's memory with other jobs. The tokenizer drops white space and never
joins words, so the ids agree exactly with those of the undivided text.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tclens.llm.tables import table
from tclens.llm.words import giving_back, slices, utf8

TOKENIZER_FILE = "word_bpe_49k.json"

_GEAR = np.random.default_rng(5).integers(0, 2**32, 256, dtype=np.uint32)
_BLANKS = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_CHUNK_BITS = 9  # chunks have 512 bytes on average

# What one task remembers: chunks up to so many bytes together, words up to a number and a length.
_CHUNK_MEMORY = 16 << 20
_WORD_MEMORY = 250_000
_WORD_LENGTH = 64

# Words are encoded this many at a time, with a symbol between them that is one token when it stands alone.
_TOGETHER = 64
_BAR = "|"


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends of the content-defined chunks of a text's bytes, by a gear hash over the last 32 bytes."""
    state = _GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        state[reach:] = state[reach:] + (state[:-reach] << np.uint32(reach))
    ends = np.flatnonzero(state >> np.uint32(32 - _CHUNK_BITS) == 0) + 1
    return np.append(ends[ends < len(data)], len(data))


class ChunkEncoder:
    """Encodes texts with one tokenizer and remembers chunks and words; ids are little-endian 32-bit bytes."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        (self.bar,) = self.tokenizer.encode(_BAR, add_special_tokens=False).ids
        self.words: dict[bytes, bytes] = {}
        self.older_words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, bytes] = {}
        self.chunk_bytes = 0

    def _encode(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Every word with its ids."""
        plain = [w for w in words if _BAR.encode() not in w]
        groups = [plain[i : i + _TOGETHER] for i in range(0, len(plain), _TOGETHER)]
        groups += [[w] for w in words if _BAR.encode() in w]
        texts = [f" {_BAR} ".join([w.decode("utf-8") for w in group]) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(found.ids, dtype="<u4")
            joined, start = ids.tobytes(), 0
            if len(group) > 1:
                for word, bar in zip(group, (np.flatnonzero(ids == self.bar) * 4).tolist()):
                    yield word, joined[start:bar]
                    start = bar + 4
            yield group[-1], joined[start:]

    def _learn(self, words: set[bytes]) -> None:
        """Make the ids of ``words`` known, from the older memory where it has them."""
        older = self.older_words
        self.words.update([(w, older[w]) for w in words if w in older])
        new = [w for w in words if w not in older]
        if new:
            self.words.update(self._encode(new))

    def _ids(self, words: list[bytes]) -> bytes:
        known = self.words
        return b"".join([known[w] for w in words])

    def encode(self, text: bytes) -> bytes:
        text = text.translate(_BLANKS)
        # Pieces of the text in order: whole words of a chunk, or a word put together at a joint.
        pieces: list[tuple[bytes | None, list[bytes]]] = []
        missing: set[bytes] = set()
        open_word, start = b"", 0
        for end in chunk_ends(np.frombuffer(text, dtype=np.uint8)).tolist() if text else ():
            chunk, start = text[start:end], end
            first, last = chunk.find(b" "), chunk.rfind(b" ")
            if first < 0:
                open_word += chunk
                continue
            open_word += chunk[:first]
            if open_word:
                pieces.append((None, [open_word]))
            inner = chunk[first:last]
            pieces.append((inner, [] if inner in self.chunks else inner.split()))
            open_word = chunk[last + 1 :]
        if open_word:
            pieces.append((None, [open_word]))
        for _, words in pieces:
            missing.update([w for w in words if w not in self.words])
        if missing:
            self._learn(missing)

        out = []
        for inner, words in pieces:
            if inner in self.chunks:
                out.append(self.chunks[inner])
                continue
            out.append(self._ids(words))
            if inner:
                self.chunks[inner] = out[-1]
                self.chunk_bytes += len(inner) + len(out[-1]) + 200
        self._forget(missing)
        return b"".join(out)

    def _forget(self, learned: set[bytes]) -> None:
        """Keep the memory within its bounds; words in use outlast the others."""
        for w in learned:
            if len(w) > _WORD_LENGTH:
                del self.words[w]
        if len(self.words) > _WORD_MEMORY // 2:
            self.older_words, self.words = self.words, {}
        if self.chunk_bytes > _CHUNK_MEMORY:
            self.chunks.clear()
            self.chunk_bytes = 0

    def decode(self, ids: bytes) -> str:
        return self.tokenizer.decode(np.frombuffer(ids, dtype="<u4").tolist(), skip_special_tokens=False)


def _all_ids(batches: Iterator[pa.Array], definition: str) -> Iterator[tuple[ChunkEncoder, list[bytes]]]:
    """The ids of all texts of a task, a few MB of texts at a time, and the encoder that made them."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    encoder = ChunkEncoder(definition)
    for texts in batches:
        data, offsets = utf8(texts)
        view = memoryview(data)
        for rows in slices(offsets):
            at = offsets[rows.start : rows.stop + 1].tolist()
            yield encoder, [encoder.encode(bytes(view[a:b])) for a, b in zip(at[:-1], at[1:])]


def _definition(spark: SparkSession, tokenizer_dir: str | None):
    """The tokenizer's file, read once here and sent to the executors, which need no folder of their own."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, TOKENIZER_FILE), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def token_ids(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """The token ids of each text as an array; null and empty texts have none."""
    definition = _definition(spark, tokenizer_dir)

    def arrays(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, ids in _all_ids(batches, definition.value):
            ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
            values = pa.Array.from_buffers(pa.int32(), ends[-1].as_py(), [None, pa.py_buffer(b"".join(ids))])
            yield pa.ListArray.from_arrays(ends, values)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return giving_back(arrays(batches))

    return encoded(text)


def token_digests(spark: SparkSession, text: Column, tokenizer_dir: str | None = None) -> Column:
    """n_tokens and the SHA-256 of each text's ids and of the text decoded from them."""
    definition = _definition(spark, tokenizer_dir)

    def structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for encoder, found in _all_ids(batches, definition.value):
            counts = [len(ids) // 4 for ids in found]
            ids_sha = [hashlib.sha256(ids).hexdigest() for ids in found]
            text_sha = [hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in found]
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    @F.arrow_udf("struct<n_tokens:long,ids_sha256:string,decoded_sha256:string>")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return giving_back(structs(batches))

    return digests(text)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the number of its tokens and digests of its ids and of the decoded text."""
    documents = table(spark, data_dir, "documents")
    return documents.select("doc_id", token_digests(spark, F.col("text")).alias("t")).select("doc_id", "t.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as training input: doc_id, source, lang, n_tokens and the token ids."""
    encoded = docs.select("doc_id", "source", "lang", token_ids(spark, F.col("text")).alias("ids"))
    return encoded.select("doc_id", "source", "lang", F.size("ids").cast("long").alias("n_tokens"), "ids")
