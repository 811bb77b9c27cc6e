import os
import random
import zlib

import numpy as np
import pytest
from documents import odd_texts, table, with_odd_rows
from tokenizers import Tokenizer

from tclens.llm.packing import OpenSequences, packed, packed_documents, token_pieces, training_sequences


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark, tokenizer):
    texts = odd_texts() + ["one <|endoftext|> two", "it's  Grün\n\n  42!"]
    rows = token_pieces(spark, table(spark, texts)).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids_of(tokenizer, text)
        assert [r.piece for r in own] == list(range(len(own)))
        assert [r.start for r in own] == [sum(p.length for p in own[:k]) for k in range(len(own))]
        assert all(r.length == 2048 for r in own[1:]) and all(len(r.ids) == 4 * r.length for r in own)


def test_sequences_are_gapless_and_keep_all_ids(spark, tokenizer):
    docs = with_odd_rows(spark)
    pieces = token_pieces(spark, docs, longest=64).cache()
    placed = packed(pieces.selectExpr("*", "'old' AS offset", "7 AS room"), 64).cache()
    assert placed.count() == pieces.count() and "room" in placed.columns
    by_sequence = {}
    for r in placed.collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length, r.ids))
    for parts in by_sequence.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:k]) for k in range(len(parts))]
        assert sum(p[1] for p in parts) <= 64
    whole = {r.sequence_id: (r.length, r.ids) for r in training_sequences(placed).collect()}
    assert whole == {k: (sum(p[1] for p in v), b"".join(p[2] for p in v)) for k, v in by_sequence.items()}
    assert packed(pieces.limit(0)).count() == 0


def test_few_sequences_are_used():
    r = random.Random(4)
    lengths = sorted((min(2048, 1 + int(r.expovariate(1 / 500))) for _ in range(5_000)), reverse=True)
    sequences = OpenSequences(2048)
    for n in lengths:
        sequences.place(n)
    assert sequences.opened <= -(-sum(lengths) // 2048) + 2


def test_place_takes_the_least_sum_of_squares():
    r = random.Random(6)
    sequences = OpenSequences(30)
    for _ in range(400):
        count, length = sequences.count.copy(), r.randint(1, 30)
        sums = []
        for room in np.flatnonzero(count[length:]) + length:
            after = count.copy()
            after[room] -= 1
            after[room - length] += room > length
            sums.append(int((after**2).sum()))
        _, offset = sequences.place(length)
        assert not sums and offset == 0 or int((sequences.count**2).sum()) == min(sums)
    with pytest.raises(ValueError):
        sequences.place(31)


def test_whole_table(spark, data_root, tokenizer):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = packed_documents(spark, folder).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows[::7]:
        ids = ids_of(tokenizer, texts[r.doc_id])[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert len({r.sequence_id for r in rows}) <= -(-sum(r.length for r in rows) // 2048) + 3
