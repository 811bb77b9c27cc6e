import hashlib
import os
from collections import Counter

import pytest
from documents import odd_texts, table, with_odd_rows
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tclens.llm.alignment import aligned_texts, alignment_measures, document_alignments

MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


@pytest.fixture(scope="module")
def encoders():
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    return left, SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def groups_of(text, encoders):
    """Plain alignment: character offsets of both sides' tokens, for texts whose tokens hold whole characters or bytes."""
    if not text or "▁" in text:
        return []
    left, right = encoders
    data = (" " + text).encode()
    a = left.encode(" " + text, add_special_tokens=False)
    ends_a, at = [], 0
    for token in a.tokens:
        at += len(token)  # one symbol per byte
        ends_a.append(at)
    ids_b = right.encode(text)
    ends_b, at = [], 0
    for i in ids_b:
        piece = right.id_to_piece(i)
        at += 1 if right.is_byte(i) else len(piece.replace("▁", " ").encode())
        ends_b.append(at)
    assert ends_a[-1] == ends_b[-1] == len(data)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        own_a, own_b = [], []
        while i < len(ends_a) and ends_a[i] <= end:
            own_a.append(a.ids[i])
            i += 1
        while j < len(ends_b) and ends_b[j] <= end:
            own_b.append(ids_b[j])
            j += 1
        groups.append((own_a, own_b))
    return groups


def reference(texts, encoders):
    groups = [groups_of(t, encoders) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for own in links for pair in own)
    highest = {}
    for (a, _), n in count.items():
        highest[a] = max(highest.get(a, 0), n)
    found = []
    for g, own in zip(groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        found.append(
            (
                sum(len(a) for a, _ in g),
                sum(len(b) for _, b in g),
                len(g),
                sum(own.values()),
                sum(n for pair, n in own.items() if count[pair] == highest[pair[0]]),
                sum(n * count[pair] for pair, n in own.items()),
                hashlib.sha256(written.encode()).hexdigest() if g else "",
            )
        )
    return found


@pytest.mark.parametrize("in_memory", [500_000, 40, 0])
def test_measures_match_plain_alignment(spark, encoders, in_memory):
    texts = [t for t in odd_texts() if t is None or len(t) < 10_000]
    texts += ["tokenizers disagree on words", "a ▁ sign", "it <s> 数据 is", "tokenizers disagree on words", "  two  spaces\n\n", "x" * 97, "=" * 3_001]
    rows = alignment_measures(spark, table(spark, texts), in_memory=in_memory).collect()
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in rows} == dict(enumerate(reference(texts, encoders)))


def test_groups_are_written_in_order(spark, encoders):
    text = "Unverständliche tokenization, 12345 quux"
    (row,) = aligned_texts(spark, table(spark, [text, text, None, ""])).collect()
    assert row.copies == 2 and row.text_key == hashlib.sha256(text.encode()).hexdigest()
    assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups_of(text, encoders))


def test_odd_and_empty_tables(spark):
    assert alignment_measures(spark, with_odd_rows(spark)).count() == len(odd_texts()) + 2
    assert alignment_measures(spark, table(spark, ["a"]).limit(0)).count() == 0


def test_whole_table(spark, data_root, encoders):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    rows = document_alignments(spark, folder).collect()
    want = dict(zip([d.doc_id for d in docs], reference([d.text for d in docs], encoders)))
    assert {r.doc_id: tuple(r[m] for m in MEASURES) for r in rows} == want
