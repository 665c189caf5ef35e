"""Removal of byte strings that already stood earlier in the corpus.

Every byte covered by a 100-byte string that starts earlier too is removed.

Each 100-byte window is filed under its smallest 24-byte hash, its anchor, so
equal windows meet under equal anchors wherever they stand. Neighbouring
windows with one anchor form a stretch. Where whole stretches are equal, all
but the first are repeated, which settles copies of any number without
comparing them. Stretches whose anchor stands nowhere else are dropped at once.

Only stretches that share an anchor but differ, at the edges of repeated
passages, are compared in depth. Equal windows reach equally far to both sides
of the anchor, so they also share the 38 bytes before it or the 38 after it.
These 62 bytes are the core of a piece; pieces whose core stands nowhere else
are dropped, and a short number stands for the core of the others. The pieces'
suffixes are sorted in small shards, the shards' Burrows-Wheeler transforms are
merged by refining how they interleave a few characters at a time, and the
intervals that no step has split are the repeated windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import shared_table
from cartwheel.llm.hashing import mix, span_hashes

LENGTH, ANCHOR = 100, 24
# Bytes on one side of the anchor that belong to a piece's core.
SIDE = (LENGTH - ANCHOR) // 2
# A window's length once two signs stand for the core.
SHORT_LENGTH = LENGTH - ANCHOR - SIDE + 2
# Stretches compared in one group, and pieces of these in one shard.
GROUP_STRETCHES, SHARD_PIECES = 5_000, 500
_PLACE_BITS = np.uint64(28)


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first and last window start and anchor position of each stretch of a text."""
    if len(data) < LENGTH:
        return (np.empty(0, np.int64),) * 5
    starts = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, starts, starts + ANCHOR)
    least = (hashes >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    span, width = 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    anchors = (least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.append(first[1:], len(anchors)) - 1
    at = anchors[first]
    content = mix(span_hashes(data, first, last + LENGTH) ^ mix((at - first).astype(np.uint64)))
    return hashes[at].view(np.int64), content.view(np.int64), first, last, at


def suffix_order(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffix starts and transform of the joined texts, each closed by a sign of its own (0)."""
    data = np.concatenate([part for t in texts for part in (t.astype(np.int64) + 1, [0])])
    ends = np.flatnonzero(data == 0)
    rank = data + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        ahead = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))[: len(rank)]
        both = rank * (rank.max() + 2) + ahead
        order = np.argsort(both, kind="stable")
        new = np.cumsum(np.concatenate([[0], both[order][1:] != both[order][:-1]]))
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order, data[order - 1].astype(np.uint16)
        step *= 2


def _strings(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Numbers for the string that starts at each position, whether a text ends in it, and the strings' length.

    Numbers ascend with the strings and fit 16 bits. The length divides
    ``depth`` and is as large as the variety of the texts allows.
    """
    texts = []
    for order, bwt in shards:
        text = np.empty(len(bwt), np.int64)
        text[order - 1] = bwt
        texts.append(text)
    codes = np.concatenate(texts) + 1
    ended, size = codes == 1, 1
    while depth % (2 * size) == 0:
        ahead = np.append(codes, np.zeros(size, np.int64))[size:]
        ahead[ended] = 0
        kinds, numbers = np.unique(codes * (codes.max() + 1) + ahead, return_inverse=True)
        if len(kinds) >= 1 << 16:
            break
        codes = numbers + 1
        ended = ended | np.append(ended, np.ones(size, bool))[size:]
        size *= 2
    return codes.astype(np.uint16), ended, size


def merge_transforms(shards: list[tuple[np.ndarray, np.ndarray]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all shards in the order of their first ``depth`` characters, and their interval numbers.

    Suffixes are numbered through the shards. Those in one interval agree in
    ``depth`` characters; a text's end agrees with nothing.
    """
    codes, ended, size = _strings(shards, depth)
    sizes = [len(bwt) for _, bwt in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.uint16), sizes)
    suffixes = np.concatenate([order + at for (order, _), at in zip(shards, np.cumsum([0, *sizes]))])
    before = np.append(np.zeros(size, np.uint16), np.where(ended, 0, codes))[: len(codes)].astype(np.uint16)[suffixes]
    # Suffixes shorter than a step follow no other one; they are sorted in by what they hold.
    short = np.flatnonzero(ended)
    short_source, alone = source[short], -1 - np.arange(len(short), dtype=np.int32)
    interval = np.zeros(len(source), dtype=np.int32)
    letters = np.concatenate([codes[short], before])
    for _ in range(0, depth, size):
        letters[len(short) :][np.argsort(source, kind="stable")] = before
        order = np.argsort(letters, kind="stable")[len(short) :]
        new, old = letters[order], np.concatenate([alone, interval])[order]
        split = np.zeros(len(order), dtype=bool)
        split[1:] = (new[1:] != new[:-1]) | (old[1:] != old[:-1])
        source = np.concatenate([short_source, source])[order]
        interval = np.cumsum(split, dtype=np.int32)
    merged = np.empty_like(suffixes)
    merged[np.argsort(source, kind="stable")] = suffixes
    return merged, interval


def repeated_windows(texts: list[np.ndarray], length: int = LENGTH, shard: int = SHARD_PIECES) -> list[np.ndarray]:
    """For each text, in order of precedence, the window starts whose content an earlier text or start has too."""
    shards = [suffix_order(texts[k : k + shard]) for k in range(0, len(texts), shard)]
    suffixes, interval = merge_transforms(shards, length)
    first = np.full(interval[-1] + 1, len(suffixes))
    np.minimum.at(first, interval, suffixes)
    repeated = np.sort(suffixes[suffixes > first[interval]])
    bounds = np.cumsum([0, *(len(t) + 1 for t in texts)])
    cuts = np.searchsorted(repeated, bounds)
    return [repeated[a:b] - o for a, b, o in zip(cuts[:-1], cuts[1:], bounds)]


def _runs(starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int]]:
    """Byte ranges covered by windows at sorted starts; windows that touch join."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, gaps + 1)].tolist(), (starts[np.append(gaps, len(starts) - 1)] + length).tolist()))


def _bytes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)


def _text_number(text: Column) -> Column:
    """60 bits of a text's digest, to tell apart rows that repeat a doc_id."""
    return F.conv(F.substring(F.md5(text.cast("binary")), 1, 15), 16, 10).cast("long")


def _pieces(data: bytes, first: int, last: int, at: int) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """First window start, bytes before the core, core and bytes after it, for the one or two cores of a stretch."""
    for start, end, core in ((first, min(last, at - SIDE), at - SIDE), (max(first, at - SIDE + 1), last, at)):
        if start <= end:
            after = core + ANCHOR + SIDE
            yield start, data[start:core], data[core:after], data[after : end + LENGTH]


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, start, end): byte ranges that repeat earlier text; ranges may overlap.

    Earlier means a smaller doc_id, then (for rows that repeat a doc_id) a
    smaller text key, then an earlier start. Equal rows count as one document.
    """
    rows = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", _text_number(F.col("text")).alias("text_key"), "text")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500].drop_duplicates(["doc_id", "text_key"])
                part = part.sort_values(["doc_id", "text_key"], na_position="first")
                parts = [stretches(_bytes(text)) for text in part.text]
                counts = [len(p[0]) for p in parts]
                out = pd.DataFrame(dict(zip(("anchor", "content", "first", "last", "at"), map(np.concatenate, zip(*parts)))))
                text_key = np.repeat(part.text_key.to_numpy(), counts)
                # A copy of something earlier in the batch needs no comparison: it goes to any task, so that
                # a very common passage does not fill one.
                copy = out.duplicated(["anchor", "content"]).to_numpy()
                anywhere = mix((text_key ^ np.arange(len(out))).astype(np.uint64)).view(np.int64)
                yield out.assign(
                    anchor=np.where(copy, anywhere, out.anchor),
                    doc_id=part.doc_id.astype("Int64").repeat(counts).array,
                    text_key=text_key,
                    copy=copy,
                )

    place = "doc_id bigint, text_key bigint, first int, last int, at int"
    equal = Window.partitionBy("anchor", "content").orderBy("doc_id", "text_key", "first")
    alike = Window.partitionBy("anchor")
    found = (
        rows.mapInPandas(find, f"{place}, anchor bigint, content bigint, copy boolean")
        .repartition("anchor")
        .withColumn("copy", F.col("copy") | (F.rank().over(equal) > 1))
        .withColumn("differs", F.min("content").over(alike) != F.max("content").over(alike))
        .where("copy or differs")
        .select("doc_id", "text_key", "first", "last", "at", "copy")
    )
    found = shared_table(found, "shared-stretches")
    copies = found.where("copy").select(
        "doc_id", "text_key", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")
    )
    edges = found.where("not copy")
    groups = max(1, math.ceil(edges.count() / GROUP_STRETCHES))
    wanted = edges.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("first", "last", "at")).alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                out = [
                    (doc_id, key, *piece)
                    for doc_id, key, text, parts in zip(part.doc_id, part.text_key, part.text, part.wanted)
                    for data in [text.encode("utf-8", "replace")]
                    for p in parts
                    for piece in _pieces(data, p["first"], p["last"], p["at"])
                ]
                yield pd.DataFrame(out, columns=["doc_id", "text_key", "start", "before", "core", "after"]).astype(
                    {"doc_id": "Int64"}
                )

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        part = part.drop_duplicates(["doc_id", "text_key", "start"])
        part = part[part.core.duplicated(keep=False)].sort_values(["doc_id", "text_key", "start"], na_position="first")
        ranges = []
        if len(part):
            numbers = pd.factorize(part.core)[0]
            signs = 256 + np.stack([numbers >> 8, numbers & 255], axis=1)
            texts = [
                np.concatenate([np.frombuffer(before, np.uint8), sign, np.frombuffer(after, np.uint8)])
                for before, sign, after in zip(part.before, signs, part.after)
            ]
            ranges = [
                (doc_id, key, start + a, start + b - SHORT_LENGTH + LENGTH)
                for doc_id, key, start, starts in zip(
                    part.doc_id, part.text_key, part.start, repeated_windows(texts, SHORT_LENGTH)
                )
                for a, b in _runs(starts, SHORT_LENGTH)
            ]
        return pd.DataFrame(ranges, columns=["doc_id", "text_key", "start", "end"]).astype({"doc_id": "Int64"})

    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("text_key") == F.col("__text_key"))
    named = wanted.select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"), "wanted")
    compared = (
        rows.join(named, same)
        .select("doc_id", "text_key", "text", "wanted")
        .mapInPandas(cut, "doc_id bigint, text_key bigint, start int, before binary, core binary, after binary")
        .groupBy(F.pmod(F.xxhash64("core"), F.lit(groups)))
        .applyInPandas(compare, "doc_id bigint, text_key bigint, start int, end int")
    )
    return copies.unionByName(compared)


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans.

    ``kept`` may split a character where a repeated string does. Null and
    empty texts have no bytes.
    """
    ranges = (
        shared_table(repeated_ranges(docs), "repeated-ranges")
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
        .select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"), "ranges")
    )
    rows = docs.select("doc_id", _text_number(F.col("text")).alias("text_key"), "text")
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("text_key") == F.col("__text_key"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, found in zip(batch.text, batch.ranges):
                data = _bytes(text or "")
                edge = np.zeros(len(data) + 1, dtype=np.int32)
                for r in found if found is not None else ():
                    edge[r["start"]] += 1
                    edge[r["end"]] -= 1
                gone = np.cumsum(edge)[:-1] > 0
                spans = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
                out.append((data[~gone].tobytes(), len(data), int(gone.sum()), spans))
            frame = pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield frame.assign(doc_id=batch.doc_id.astype("Int64").to_numpy())

    return (
        rows.join(ranges, same, "left")
        .select("doc_id", "text", "ranges")
        .mapInPandas(keep, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
    )
