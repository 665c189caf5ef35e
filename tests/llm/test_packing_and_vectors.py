"""Sequence packing round trips and recall of the vector search."""

from __future__ import annotations

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from cartwheel.llm.packing import TextEncoder, pack_sequences, plan_sequences, token_pieces
from cartwheel.llm.vector_search import nearest_neighbours


def test_plans_place_every_document_once_without_overlap():
    chance = random.Random(2)
    for _ in range(100):
        capacity = chance.choice([10, 50, 2048])
        counts = {chance.randint(1, capacity): chance.randint(1, 40) for _ in range(30)}
        sequences, placed = {}, {}
        for length, first, end, sequence, offset in plan_sequences(counts, capacity):
            for k in range(first, end):
                sequences.setdefault(sequence + k - first, []).append((offset, length))
                placed.setdefault(length, set()).add(k)
        assert {n: len(p) for n, p in placed.items()} == counts
        for parts in sequences.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= capacity


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_packed_ids_are_those_of_the_texts(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    rows = [(k, "some words and more " * k) for k in range(60)] + [(100, None), (101, ""), (None, "x"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    packed = pack_sequences(token_pieces(docs, path, 64, keep_ids=True), 64).toPandas()
    texts = {}
    for row in packed.sort_values("start").itertuples():
        if row.doc_id == row.doc_id and row.doc_id != 5:
            texts.setdefault(int(row.doc_id), []).extend(row.token_ids)
    assert all(texts[k] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in rows if k in texts)
    used = packed.groupby("sequence_id").agg(total=("length", "sum"), end=("offset", "max"))
    assert used.total.max() <= 64 and len(used) <= np.ceil(packed.length.sum() / 64) + 1
    assert pack_sequences(token_pieces(docs.limit(0), path)).isEmpty()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_words_are_encoded_once_and_as_the_tokenizer_does():
    encoder = TextEncoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8"))
    encode, new = encoder._encode, []
    encoder._encode = lambda texts: new.extend(texts) or encode(texts)
    encoder.encode(pa.array(["Word word, WORD.\nword", "word. Word,"]))
    assert sorted(new) == [",", ".", "word"]

    # Texts made up for the test, from parts that change what their neighbours mean.
    parts = ["a", "B", "J\u030c", "=\u0338", "'s", "'", "'T", ".", "%%", "9", "É", "e\u0301", "İ", "Σ", "中", "\u1100\u1161", "😀"]
    parts += ["<|endoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", "  ", "\n", "\x0b", "\x1c", "\x00", "\x85", "\u00a0", "\u0301"]
    chance = random.Random(5)
    texts = ["".join(chance.choices(parts, k=chance.randint(0, 12))) for _ in range(20_000)]
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [e.ids for e in expected]


def test_vector_search_finds_nine_in_ten(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(1500, 12)).astype(np.float32)
    vectors[100:400] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 12), (2002, [float("nan")] * 12), (2003, [None] + [1.0] * 11), (None, [1.0] * 12), rows[40]]
    found = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), every=20, k=10).toPandas()
    hits = total = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors.astype(float) * vectors[query].astype(float)).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(len(scores)), -scores))[:10]
        hits += len(set(best) & set(part.vec_id))
        total += 10
        assert list(part.sort_values("rank").score) == sorted(part.score, reverse=True)
        assert np.allclose(part.score, scores[part.vec_id])
    assert total == 750 and hits >= 0.9 * total
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), every=20).isEmpty()
