"""Near-duplicate documents by Order MinHash and banded alignment.

Every document gets several sketches. A sketch takes the three smallest of
its five-word shingles under one hash function, repeats told apart by how
often they came before, and keeps them in text order. Two documents share a
sketch with a chance that falls with their edit distance, also when the same
passages stand in another order. Documents that share a sketch are aligned
word by word, and only pairs of at least the wanted similarity link up.

Groups of copies stay cheap at any size. Equal texts are one node. In each
sketch bucket all members are compared with one leader, the member whose
other sketches are shared most (the text that the copies come from, if it is
there). Texts still apart after that are compared if they share one of their
rarest shingles, which every pair does that shares the wanted part of its
shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from bisect import bisect_left

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from cartwheel.llm.common import arrow_batches, shared_table, text_key
from cartwheel.llm.graph import connected_components
from cartwheel.llm.hashing import mix, occurrence_labelled, shingles, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 16
SKETCH_SHINGLES = 3
# Pairs of texts go to Python in batches of about this size, however long the texts are.
BATCH_BYTES = 16 << 20


def order_sketches(labelled: np.ndarray, sketches: int = SKETCHES, picks: int = SKETCH_SHINGLES) -> np.ndarray:
    """``sketches`` hashes, each of the ``picks`` smallest shingles in text order."""
    factors = mix(np.arange(1, sketches + 1, dtype=np.uint64)) | np.uint64(1)
    order = (labelled ^ (labelled >> np.uint64(31))) * factors[:, None]
    order ^= order >> np.uint64(32)
    rows = np.arange(sketches)
    places = np.empty((min(picks, len(labelled)), sketches), dtype=np.int64)
    for k in range(len(places)):
        places[k] = order.argmin(axis=1)
        order[rows, places[k]] = np.uint64(0xFFFFFFFFFFFFFFFF)
    places.sort(axis=0)
    out = factors.copy()
    for row in places:
        out = mix(out * np.uint64(0x2545F4914F6CDD1D) + labelled[row])
    return out


def _rising(places: np.ndarray) -> np.ndarray:
    """Where one of the longest rising subsequences of ``places`` stands."""
    if (np.diff(places) > 0).all():
        return np.arange(len(places))
    tails: list[int] = []
    ends: list[int] = []
    before = np.full(len(places), -1)
    for k, place in enumerate(places.tolist()):
        at = bisect_left(tails, place)
        before[k] = ends[at - 1] if at else -1
        tails[at : at + 1] = [place]
        ends[at : at + 1] = [k]
    chain = [ends[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return np.array(chain[::-1])


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    return occurrence_labelled(shingles(words, SHINGLE_WORDS))


def aligned_similarity(
    a: np.ndarray, b: np.ndarray, least: float = SIMILARITY, a_shingles: np.ndarray | None = None
) -> float:
    """Share of aligned words in two word sequences: aligned / (words of both - aligned).

    Shingles that both hold in the same order fix the alignment. With a
    similarity of at least ``least`` their places differ by no more than the
    words that may be missing, which is the width of the band. Words between
    them count if they stand as far apart as the shingle before or after, so a
    changed word costs one word and not the five shingles around it. The value
    may be too low below ``least``, and where words were put in or left out at
    places less than a shingle apart.
    """
    if not len(a) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    x, y = labelled_shingles(a) if a_shingles is None else a_shingles, labelled_shingles(b)
    order = np.argsort(x)
    found = order[np.searchsorted(x, y, sorter=order).clip(max=len(x) - 1)]
    band = int((1 - least) * (len(a) + len(b))) + 1
    there = np.flatnonzero((x[found] == y) & (np.abs(found - np.arange(len(y))) <= band))
    if not len(there):
        return 0.0
    there = there[_rising(found[there])]
    # Both texts' starts and ends lie on each other as well.
    starts = np.concatenate([[-1], found[there], [len(a)]])
    there = np.concatenate([[-1], there, [len(b)]])
    word = np.arange(len(a))
    following = np.searchsorted(starts, word, side="right")
    aligned = np.zeros(len(a), dtype=bool)
    for nearest in (following - 1, following):
        place = word + there[nearest] - starts[nearest]
        inside = (place >= np.maximum(there[following - 1], 0)) & (place < there[following])
        aligned |= inside & (b[place.clip(0, len(b) - 1)] == a)
    common = min(int(aligned.sum()), len(b))
    return common / (len(a) + len(b) - common)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch.text:
            labelled = labelled_shingles(word_hashes(text))
            rows.append(order_sketches(labelled).view(np.int64) if len(labelled) else [])
        yield pd.DataFrame({"node": batch.node, "doc_id": batch.doc_id, "sketches": rows})


def _hashed_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        # Half of each hash is enough to compare words at given places.
        words = [word_hashes(text).astype(np.uint32).view(np.int32) for text in batch.text]
        yield pd.DataFrame({"node": batch.node, "words": words})


@F.pandas_udf(DoubleType())
def _pair_similarity(a: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
    last, kept, out = None, None, []
    for node, x, y in zip(a, left, right):
        x, y = x.astype(np.uint64), y.astype(np.uint64)
        if node != last:
            last, kept = node, labelled_shingles(x)
        out.append(aligned_similarity(x, y, a_shingles=kept))
    return pd.Series(out, dtype="float64")


def _links(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("words").alias("words_a"))
    right = texts.select(F.col("node").alias("b"), F.col("words").alias("words_b"))
    compared = pairs.join(right, "b").join(left, "a")
    shorter, longer = F.least(*map(F.size, ("words_a", "words_b"))), F.greatest(*map(F.size, ("words_a", "words_b")))
    with arrow_batches(pairs.sparkSession, BATCH_BYTES):
        return shared_table(
            compared.where(shorter >= similarity * longer)
            .select("a", "b", _pair_similarity("a", "words_a", "words_b").alias("similarity"))
            .where(F.col("similarity") >= similarity)
            .select("a", "b"),
            "links",
        )


def _rare_shingle_pairs(texts: DataFrame, parts: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of nodes in different parts that can reach the similarity.

    Two sets with that similarity share one of their rarest shingles, as many
    as may be missing plus one. Texts that differ from their group in more
    places than allowed have only shingles of their own there and pair with
    nothing. For each shingle the part that holds it most often is not paired
    with itself, so a large group costs its size and not its square.
    """

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, component, words in zip(batch.node, batch.component, batch.words):
                own = labelled_shingles(words.astype(np.uint64)).view(np.int64)
                rarest = len(own) - int(np.ceil(similarity * len(own))) + 1
                yield pd.DataFrame({"node": node, "component": component, "shingle": own, "size": len(own), "rarest": rarest})

    rows = shared_table(
        texts.join(parts, "node").mapInPandas(
            explode, "node binary, component binary, shingle bigint, size int, rarest int"
        ),
        "shingles",
    )
    counts = rows.groupBy("shingle").agg(F.count("*").alias("count"))
    by_rarity = Window.partitionBy("node").orderBy("count", "shingle")
    rare = shared_table(
        rows.join(counts, "shingle")
        .withColumn("place", F.row_number().over(by_rarity))
        .where("place <= rarest and count > 1")
        .select("shingle", "node", "component", "size", (F.col("size") - F.col("place")).alias("after")),
        "rare-shingles",
    )
    held = rare.groupBy("shingle", "component").agg(F.count("*").alias("held"))
    most = held.groupBy("shingle").agg(
        F.max(F.struct("held", "component")).getField("component").alias("main"), F.count("*").alias("parts")
    )
    others = rare.join(most.where("parts > 1"), "shingle").where("component != main")
    first = others.select("shingle", *(F.col(c).alias(f"{c}_x") for c in ("node", "component", "size", "after")))
    second = rare.select("shingle", *(F.col(c).alias(f"{c}_y") for c in ("node", "component", "size", "after")))
    # What two sets can share, if this is the rarest shingle that they share.
    reach = 1 + F.least("after_x", "after_y")
    wanted = similarity / (1 + similarity) * (F.col("size_x") + F.col("size_y"))
    return shared_table(
        first.join(second, "shingle")
        .where((F.col("component_x") != F.col("component_y")) & (reach >= wanted - 1e-6))
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"))
        .distinct(),
        "rare-pairs",
    )


def _classes_by_text(docs: DataFrame, similarity: float) -> DataFrame:
    """One row per row of ``docs``: doc_id, node (its text key), class_id, class_size and class_node.

    ``class_node`` is the smallest text key among the texts that hold the
    smallest doc_id of the class. The last three are null for a null text.
    """
    keyed = docs.select("doc_id", "text", text_key(F.col("text")).alias("node"))
    sketched = keyed.where(F.col("text").isNotNull()).mapInPandas(
        _sketch, "node binary, doc_id bigint, sketches array<bigint>"
    )
    nodes = shared_table(
        sketched.groupBy("node").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("sketches").alias("sketches")
        ),
        "sketches",
    )
    members = nodes.select("node", F.posexplode("sketches").alias("number", "sketch")).select(
        "node", F.xxhash64("number", "sketch").alias("bucket")
    )
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = shared_table(members.join(sizes, "bucket"), "buckets")
    weight = shared.groupBy("node").agg(F.sum(F.log("size")).alias("weight"))
    leaders = (
        shared.join(weight, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("weight", "node")).getField("node").alias("a"))
    )
    first = shared_table(
        shared.join(leaders, "bucket").where("node != a").select("a", F.col("node").alias("b")).distinct(), "pairs"
    )
    needed = shared.select("node").distinct()
    source = nodes.join(needed, "node", "left_semi").select("node", F.col("doc_id").alias("__doc_id"))
    texts = shared_table(
        keyed.join(source, (keyed.node == source.node) & keyed.doc_id.eqNullSafe(F.col("__doc_id")), "left_semi")
        .select("node", "text")
        .mapInPandas(_hashed_words, "node binary, words array<int>"),
        "words",
    )
    links = _links(first, texts, similarity)
    parts = connected_components(links)
    placed = shared.join(parts, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    split = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    apart = shared_table(placed.join(split.select("bucket"), "bucket", "left_semi"), "parts")
    second = _rare_shingle_pairs(texts, apart.select("node", "component").distinct(), similarity)
    components = connected_components(links.union(_links(second, texts, similarity)))
    classes = shared_table(
        nodes.join(components, "node", "left").select(
            "node", "doc_id", "copies", F.coalesce("component", "node").alias("component")
        ),
        "classes",
    )
    named = classes.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).getField("node").alias("class_node"),
    )
    member = classes.join(named, "component").select("node", "class_id", "class_size", "class_node")
    return keyed.select("doc_id", "node").join(member, "node", "left")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, class_size and whether the row represents its class.

    A class holds documents linked by equal text or by a similarity of at
    least ``similarity``, directly or through others. ``class_id`` is the
    smallest doc_id in it. A null text is in no class with others (class_id
    is its own doc_id); an empty text equals other empty texts. Of rows that
    repeat the smallest doc_id of a class, each represents it.
    """
    return (
        _classes_by_text(docs, similarity)
        .select(
            "doc_id",
            F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
        )
        .withColumn("representative", F.col("doc_id").eqNullSafe(F.col("class_id")))
    )


def keep_representatives(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each class of near duplicates; all columns stay.

    The row with the smallest doc_id stays (a null one only if there is no
    other); of rows that repeat that doc_id, the one with the smallest text key
    and, if equal, any one. Rows are told apart by doc_id and text, so a doc_id
    that is null or stands for several texts takes no other text with it. Rows
    with a null text all stay.
    """
    copies = (
        _classes_by_text(docs, similarity)
        .where("class_size > 1")
        .groupBy("doc_id", "node", "class_id", "class_node")
        .agg(F.count("*").alias("n"))
        .withColumnsRenamed({"doc_id": "__doc_id", "node": "__node"})
    )
    stays = F.col("__doc_id").eqNullSafe(F.col("class_id")) & (F.col("__node") == F.col("class_node"))
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("__text_key") == F.col("__node"))
    keyed = docs.withColumn("__text_key", text_key(F.col("text")))
    left = keyed.join(copies.where(~stays).select("__doc_id", "__node"), same, "left_anti")
    repeated = copies.where(stays & (F.col("n") > 1)).select("__doc_id", "__node")
    once = left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "__text_key"])
    return left.join(repeated, same, "left_anti").unionByName(once).drop("__text_key")
