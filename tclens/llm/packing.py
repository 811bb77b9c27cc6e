"""Packing tokenized documents into training sequences of a fixed length.

Documents are placed one by one, longest first. Each goes to the open sequence
where the squared numbers of open sequences per free length sum up to the least
afterwards. That keeps the free lengths varied, so nearly every later document
finds a place it fills exactly. A new sequence is opened only when no open one
has room, and only documents longer than a sequence are cut.

Documents are dealt evenly over tasks, and each task packs its own share as the
rows come in: it holds the numbers of the open sequences, never the documents.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tclens.llm.byte_tokens import TOKENIZER_FILE, byte_tokenizer, tokenizer_file
from tclens.llm.tables import stored, table
from tclens.llm.words import slices, utf8

SEQUENCE_TOKENS = 2048
SEPARATOR = 0  # the token id that ends every document
# So many pieces are packed by one task; a task leaves about one sequence partly empty.
_PIECES_PER_TASK = 50_000


def token_pieces(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """The tokens of every document and a separator, in pieces of at most ``longest`` tokens.

    Columns: doc_id, piece (from 0), start (the document's tokens before it),
    length and ids (little-endian unsigned 32-bit integers). All pieces of a
    document but the first are full. A null text is an empty one, which is only
    a separator. Each row of ``docs`` is a document of its own, whatever its id.
    """
    definition = tokenizer_file(spark, TOKENIZER_FILE, tokenizer_dir)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(definition.value)
        for batch in batches:
            for rows in slices(utf8(batch.column(1))[1]):
                found = []
                for doc_id, text in zip(*(batch.column(i).slice(rows.start, len(rows)).to_pylist() for i in (0, 1))):
                    ids = np.append(tokenizer.encode(text or ""), np.uint32(SEPARATOR)).astype("<u4")
                    start, end = 0, (len(ids) - 1) % longest + 1
                    for piece in range(-(-len(ids) // longest)):
                        found.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                        start, end = end, end + longest
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class OpenSequences:
    """Sequences with room left, by how much they have."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.opened = 0
        self.by_room: dict[int, list[int]] = defaultdict(list)
        self.count = np.zeros(capacity + 1, dtype=np.int64)  # open sequences per free length; none counts as free at 0

    def place(self, length: int) -> tuple[int, int]:
        """The number of the sequence that takes a piece of ``length`` tokens, and the place there."""
        if not 0 < length <= self.capacity:
            raise ValueError(f"a piece of {length} tokens does not fit a sequence of {self.capacity}")
        # Moving one sequence from room r to room r - length changes the sum of squares by 2 (count there - count here + 1).
        here, there = self.count[length:], self.count[: self.capacity + 1 - length]
        change = 2 * (there - here + 1)
        change[0] = 1 - 2 * here[0]  # a full sequence is no longer open
        room = length + int(np.argmin(np.where(here > 0, change, np.iinfo(np.int64).max)))
        if self.count[room]:
            number = self.by_room[room].pop()
            self.count[room] -= 1
        else:
            room, number = self.capacity, self.opened
            self.opened += 1
        if room > length:
            self.by_room[room - length].append(number)
            self.count[room - length] += 1
        return number, self.capacity - room


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id each is packed into and its offset there.

    ``pieces`` should be a written table: it is counted first. It needs a column
    ``length`` from 1 to ``capacity``; all others, whatever their names, pass
    through, but for earlier columns sequence_id and offset, which are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    at = pieces.columns.index("length")
    tasks = max(1, -(-pieces.count() // _PIECES_PER_TASK))
    schema = StructType([*pieces.schema.fields]).add("sequence_id", LongType()).add("offset", LongType())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences, own = OpenSequences(capacity), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = np.array([sequences.place(n) for n in batch.column(at).to_pylist()], dtype=np.int64).reshape(-1, 2)
            new = [pa.array(places[:, 0] + own), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(batch.columns + new, names=schema.names)

    # A full order makes a repeated task place every piece as before.
    dealt = pieces.repartition(tasks).sortWithinPartitions(F.col("length").desc(), F.xxhash64(*pieces.columns))
    return dealt.mapInArrow(place, schema)


def training_sequences(pieces: DataFrame) -> DataFrame:
    """Packed pieces with their ids put together: sequence_id, length and ids, one row per sequence."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda part: part["ids"])
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document stands among the training sequences, with a checksum of its ids."""
    pieces = token_pieces(spark, table(spark, data_dir, "documents"))
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "packing-pieces")
    return packed(pieces)
