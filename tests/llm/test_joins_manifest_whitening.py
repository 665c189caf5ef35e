"""The similarity join, the Merkle manifest and whitening against direct computations. All rows are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm.manifest import folded, merkle_manifest, proof_digest, row_digest
from cartwheel.llm.shingle_join import choose_matches, least_shared, similar_components
from cartwheel.llm.whitening import whiten


def _components(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets[key] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {key: key for key in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
                    found[a] = found[b] = min(found[a], found[b])
        if all(found[found[a]] == found[a] for a in texts):
            break
    return {key: (len(sets[key]), found[key]) for key in texts}


def _varied(chance: random.Random, words: list[str], changes: int) -> str:
    words = list(words)
    for _ in range(changes):
        at = chance.randrange(len(words))
        words[at : at + chance.randint(0, 2)] = [f"new{chance.randrange(10**6)}"]
    return " ".join(words)


def test_similar_documents_link_exactly_as_all_pairs_do(spark):
    chance = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)]
    originals = [chance.choices(vocabulary, k=n) for n in (4, 5, 9, 10, 30, 80, 80, 200, 400)]
    texts: dict[int, str | None] = {}
    for words in originals:
        for changes in (0, 0, *chance.choices(range(12), k=12)):
            texts[len(texts)] = _varied(chance, words, min(changes, len(words) // 3))
    stock = chance.choices(vocabulary, k=60)
    for _ in range(25):  # one passage that many texts share
        texts[len(texts)] = " ".join(stock + chance.choices(vocabulary, k=chance.randint(8, 20)))
    texts |= {900: None, 901: "", 902: " \t\n", 903: "One", 904: "one", 905: "É one", 906: "é one"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").withColumn("size", F.lit("x"))
    found = similar_components(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _components(texts)
    assert len(found) == len(texts)


def test_join_of_odd_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (7, "other words"), (3, None)]
    found = similar_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    key = lambda r: (r[0] or 0, r[1])
    assert sorted(map(tuple, found), key=key) == [(None, 2, 7), (3, 0, 3), (7, 1, 7), (7, 2, 7), (7, 2, 7)]
    assert similar_components(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()


def test_prefixes_grow_where_common_shingles_make_many_candidates():
    rare = choose_matches(100, np.array([2] * 90), 80)
    common = choose_matches(100, np.array([2] * 12 + [5000] * 78), 80)
    assert rare[0] > 1 and common[0] < rare[0]
    assert all(length == matches + 90 - least_shared(100, 80) for matches, length in (rare, common))
    assert choose_matches(100, np.array([9] * 79), 80) == (0, 0)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str], fanout: int) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[k : k + fanout])) for k in range(0, len(below), fanout)])
    return levels


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_equals_a_tree_built_in_one_place(spark, fanout):
    groups = {None: 1, "": 2, "b": 83, "é": 27, "z": 28, "a": 10}
    rows = [(k, name, f"{name}{k}") for name, n in groups.items() for k in range(n)] + [(5, "b", "b5")]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "block bigint, tree string, digest string")
    table = table.withColumn("digest", F.sha2("digest", 256))
    # Blocks of fanout ** 2 leaves, so that trees span up to eleven blocks and several rounds.
    found = merkle_manifest(table, "tree", "block", "digest", fanout, block_levels=2)
    found = found.withColumn("folded", folded(F.col("digest"), F.col("before"), F.col("after"))).withColumn(
        "proof", proof_digest(F.col("before"), F.col("after"))
    )
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {
        name: _tree([_digest(f"{n}{k}") for k, n in sorted((k, n) for k, n, _ in rows if n == name)], fanout)
        for name in names
    }
    top = _tree([trees[name][-1][0] for name in names], fanout)
    seen = 0
    for row in found.collect():
        levels = trees[row.tree]
        assert (row.subroot, row.root, row.folded) == (levels[-1][0], top[-1][0], top[-1][0])
        siblings, seen = "", seen + 1
        for at, path in ((levels[0].index(row.digest), levels), (names.index(row.tree), top)):
            for nodes in path[:-1]:
                start = at - at % fanout
                siblings += "".join(nodes[start:at] + nodes[at + 1 : start + fanout])
                at //= fanout
        if (row.tree, row.block) != ("b", 5):  # equal leaves have proofs of their own
            assert row.proof == _digest(siblings)
    assert seen == len(rows)
    assert merkle_manifest(table.limit(0), "tree", "block", "digest", fanout).isEmpty()


def test_row_digest_keeps_fields_apart(spark):
    rows = spark.createDataFrame([("a", "é\n"), (None, ""), ("", None)], "x string, y string")
    found = [r[0] for r in rows.select(row_digest(F.col("x"), F.col("y"))).collect()]
    assert found == [_digest("1:a3:é\n"), _digest("-0:"), _digest("0:-")]


def test_whitened_vectors_have_unit_covariance(spark):
    chance = np.random.default_rng(4)
    vectors = chance.normal(size=(700, 6)) @ chance.normal(size=(6, 6)) * 300 + 10**6
    vectors = np.floor(vectors).astype(int)
    vectors[:200] = vectors[0]
    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (903, [1, 2])]
    table = spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "number bigint, values array<bigint>"
    )
    found = whiten(table, "values", components=4, block_rows=64)
    rows = found.rows.toPandas().sort_values("number")
    whitened = np.stack(rows.whitened)
    centred = vectors - vectors.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = centred @ directions[:, :1:-1] / np.sqrt(variances[:1:-1])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-8)
    assert np.allclose(whitened.T @ whitened / len(vectors), np.eye(4), atol=1e-9)
    assert np.allclose(found.explained, variances[:1:-1] / variances.sum())
    assert found.count == len(vectors) == len(rows) and found.identity_error < 1e-9
    total = vectors.sum(axis=0)
    assert list(rows.deviation) == [int(((len(vectors) * v - total) ** 2).sum()) for v in vectors]


def test_vectors_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id bigint, x array<bigint>")
    found = whiten(table, "x")
    assert [(r.deviation, list(r.whitened)) for r in found.rows.collect()] == [(0, []), (0, [])]
    assert whiten(table.limit(0), "x") is None
