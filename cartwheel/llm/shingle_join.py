"""Exact similarity join of documents on their sets of word shingles.

All documents with a Jaccard similarity of at least ``percent`` are linked.
A common order, rarest shingles first, makes similar sets share shingles near
their fronts. How much of its front a document is found by, its prefix, is
its own choice: with a prefix longer by k - 1 shingles, partners have to share
k of them. Every document takes the k for which the postings of its shingles
promise the least work. Two documents are compared if they share as many
prefix shingles as the less demanding one asks for.

Work stays in proportion to groups of copies. Equal sets are one node. The
members of a posting list are first compared with one of them; afterwards
only documents that are not connected yet are paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import shared_table, text_key
from cartwheel.llm.graph import connected_components
from cartwheel.llm.hashing import shingles, span_hashes

SHINGLE_WORDS = 5
PERCENT = 80
# Comparing two sets costs about one posting for so many shingles.
SHINGLES_PER_POSTING = 100


def shingle_set(text: bytes, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; letters A-Z count as lower case."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    return np.unique(shingles(span_hashes(data, edges[::2], edges[1::2]), size))


def least_shared(size, percent: int):
    """How many shingles a set of ``size`` shares at least with any similar one."""
    return -(-percent * size // 100)


def choose_matches(size: int, postings: np.ndarray, percent: int) -> tuple[int, int]:
    """(k, prefix length) of least estimated work for a set of ``size`` shingles.

    ``postings`` counts the holders of those that others hold as well, rarest
    first; the prefix is counted in these. A set that can have no partner gets (0, 0).
    """
    spare = len(postings) - least_shared(size, percent)
    if spare < 0:
        return 0, 0
    rows = np.cumsum(postings)[spare:].astype(float)
    matches = np.arange(1, len(rows) + 1)
    # Each candidate takes at least ``matches`` of the rows.
    work = rows + rows / matches * size / SHINGLES_PER_POSTING
    best = int(work.argmin())
    return best + 1, spare + best + 1


def _summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, text_key, node, size, front, wanted) per row; ``node`` stands for the set, null for an empty one.

    ``front`` are the set's shingles of smallest hash. A similar set has
    ``wanted`` of them in its own front.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                own = shingle_set(text or b"", words)
                least = least_shared(len(own), percent)
                front = own[: len(own) - least + 1 + len(own) // 10]
                node = md5(own.tobytes()).digest() if len(own) else None
                rows.append((node, len(own), front.view(np.int64), 1 + least // 10))
            sets = pd.DataFrame(rows, columns=["node", "size", "front", "wanted"], index=batch.index)
            yield pd.concat([batch[["doc_id", "text_key"]], sets], axis=1)

    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    schema = "doc_id bigint, text_key binary, node binary, size bigint, front array<bigint>, wanted bigint"
    return keyed.mapInPandas(summarise, schema)


def _sets(texts: DataFrame, words: int) -> DataFrame:
    """(id, size, shingles) of every text (id, text)."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [shingle_set(text, words) for text in batch.text]
            yield pd.DataFrame({"id": batch.id, "size": map(len, own), "shingles": [s.view(np.int64) for s in own]})

    return shared_table(texts.mapInPandas(build, "id bigint, size bigint, shingles array<bigint>"), "shingle-sets")


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """(shingle, place, id, size, own, matches): the shingles that each set is found by, rarest first.

    ``own`` counts the shingles that no other set has. They would come before all others.
    """

    def choose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for size, postings, held in zip(batch["size"], batch.postings, batch.held):
                matches, length = choose_matches(size, postings, percent)
                rows.append((size - len(held), matches, held[:length]))
            chosen = pd.DataFrame(rows, columns=["own", "matches", "prefix"], index=batch.index)
            yield pd.concat([batch[["id", "size"]], chosen], axis=1)

    tokens = sets.select("id", "size", F.explode("shingles").alias("shingle"))
    counts = tokens.groupBy("shingle").agg(F.count("*").alias("count")).where("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("held")
    ranked = (
        tokens.join(counts, "shingle")
        .groupBy("id", "size")
        .agg(rarest_first)
        .select("id", "size", F.col("held.count").alias("postings"), F.col("held.shingle").alias("held"))
    )
    columns = ["id", "size", "own", "matches"]
    schema = ", ".join(f"{c} bigint" for c in columns) + ", prefix array<bigint>"
    postings = ranked.mapInPandas(choose, schema).select(*columns, F.posexplode("prefix").alias("place", "shingle"))
    return shared_table(postings, "prefixes")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are similar, by their whole sets."""
    side = lambda name: sets.select(
        F.col("id").alias(name), F.col("size").alias(f"size_{name}"), F.col("shingles").alias(f"shingles_{name}")
    )
    compared = pairs.join(side("b"), "b").join(side("a"), "a")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = common * (100 + percent) >= percent * (F.col("size_a") + F.col("size_b"))
    return shared_table(compared.where(similar).select("a", "b"), "similar-sets")


def _leader_pairs(prefixes: DataFrame) -> DataFrame:
    """Every set with one holder of each of its prefix shingles: the one with the smallest share of own shingles."""
    leaders = prefixes.groupBy("shingle").agg(
        F.min(F.struct((F.col("own") / F.col("size")).alias("own"), "id")).getField("id").alias("a")
    )
    return prefixes.join(leaders, "shingle").where("id != a").select("a", F.col("id").alias("b")).distinct()


def _remaining_pairs(prefixes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that share enough of their prefixes.

    For each shingle, the component that holds it most often is not paired
    with itself, so a large group costs its size and not its square.
    """
    named = components.select(F.col("node").alias("id"), "component")
    placed = prefixes.join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
    placed = shared_table(placed, "placed-prefixes")
    held = placed.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    main = held.groupBy("shingle").agg(
        F.max(F.struct("held", "component")).getField("component").alias("main"), F.count("*").alias("components")
    )
    mixed = main.where("components > 1").select("shingle", "main")
    side = lambda x: placed.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in placed.columns if c != "shingle"))
    rest = side("x").join(mixed, "shingle").where("component_x != main")
    # Similar sets of these sizes share so many shingles; the first ``matches`` of them stand in front of the others.
    least = F.ceil((F.col("size_x") + F.col("size_y")) * percent / (100 + percent))
    held = lambda x: F.col(f"size_{x}") - F.col(f"own_{x}")
    in_front = lambda x: F.col(f"place_{x}") < held(x) - least + F.least("matches_x", "matches_y")
    # What they can share before a shingle and from it on.
    most = F.least("place_x", "place_y") + F.least(held("x") - F.col("place_x"), held("y") - F.col("place_y"))
    met = (
        (F.col("component_x") != F.col("component_y"))
        & ((F.col("component_y") == F.col("main")) | (F.col("id_x") < F.col("id_y")))
        & in_front("x")
        & in_front("y")
        & (most >= least)
    )
    return (
        rest.join(side("y"), "shingle")
        .where(met)
        .groupBy(F.least("id_x", "id_y").alias("a"), F.greatest("id_x", "id_y").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("matches_x", "matches_y")).alias("matches"))
        .where("shared >= matches")
        .select("a", "b")
    )


def similar_components(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``n_shingles`` is the size of the set of distinct ``words``-word shingles;
    a shorter text is one shingle. Two documents link if their sets share at
    least ``percent`` hundredths of their union. ``component_id`` is the
    smallest doc_id that can be reached by links (null ones aside). A null text, or one without
    words, is linked with nothing. Repeated rows all count and are linked.
    """
    # The fronts are far larger than the rest, and computed again rather than kept.
    summaries = _summaries(docs, words, percent)
    fronts = summaries.select("doc_id", "text_key", "front")
    summaries = shared_table(summaries.drop("front"), "summaries")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "wanted")).alias("row")
    nodes = summaries.where("node is not null").groupBy("node").agg(first)
    nodes = shared_table(nodes.select(F.monotonically_increasing_id().alias("id"), "node", "row.*"), "different-sets")

    source = nodes.select("id", F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"))
    same = (F.col("text_key") == F.col("__text_key")) & F.col("doc_id").eqNullSafe(F.col("__doc_id"))
    fronts = fronts.join(source, same).select("id", F.explode("front").alias("shingle"))
    shared = fronts.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1").select("shingle")
    found = fronts.join(shared, "shingle").groupBy("id").agg(F.count("*").alias("found"))
    possible = shared_table(nodes.join(found, "id").where("found >= wanted").select("id"), "sets-with-partners")

    keyed = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("text"))
    sets = _sets(keyed.join(source.join(possible, "id"), same).dropDuplicates(["id"]).select("id", "text"), words)
    prefixes = _prefixes(sets, percent)
    links = _similar(_leader_pairs(prefixes), sets, percent)
    remaining = _remaining_pairs(prefixes, connected_components(links), percent)
    components = connected_components(links.union(_similar(remaining, sets, percent)))

    placed = nodes.select("id", "node", "doc_id").join(components.withColumnRenamed("node", "id"), "id", "left")
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    named = placed.join(smallest, "component", "left").select(
        "node", F.coalesce("smallest", "doc_id").alias("component_id")
    )
    return summaries.select("doc_id", "size", "node").join(named, "node", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
