"""Packing of tokenised documents into training sequences of fixed length.

How documents share sequences depends on their lengths alone, so the plan is
made from the counts per length, at most as many numbers as a sequence has
tokens. Documents longer than a third of a sequence go at most two to a
sequence, each matched with the longest partner that still fits. Shorter
ones then fill the gaps, longest first, each in the smallest gap that takes
it. The plan names a range of sequences for a range of documents of one
length; a document finds its place by its number among those of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from pathlib import Path
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cartwheel.llm.common import arrow_batches, shared_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
# A task remembers the ids of up to twice as many words, each of at most so many characters.
KNOWN_WORDS, KNOWN_WORD_LENGTH = 250_000, 64
SIGN_AFTER_WORD = r"([0-9A-Za-z])([!-/:-@\[-`{-~])"
# Texts go to the tokenizer in batches of about so many bytes.
TEXT_BATCH_BYTES = 4 << 20


class TextEncoder:
    """Token ids of texts, each word encoded once while it is remembered.

    Words are what ASCII white space separates. Where the tokenizer itself parts
    ASCII letters and digits from a sign after them, or ignores their case, so
    do the words. Texts with special tokens in them are encoded whole, and so is
    every text if white space means more to the tokenizer than the end of a word.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        probe = "One  two,\nthree\t4 "
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = "|".join(re.escape(token.content) for token in added)
        self.by_word = self._encode([probe]) == [b"".join(self._encode(probe.split()))] and not any(
            token.normalized for token in added
        )
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.any_case = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self.signs_apart = splitter is not None and all(
            [piece for piece, _ in splitter.pre_tokenize_str(before + sign)] == [before, sign]
            for before, sign in product(ascii_letters + digits, punctuation)
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.fromiter(e.ids, "<u4").tobytes() for e in encoded]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from memory where it is known."""
        if len(self.recent) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        missing = set(words).difference(self.recent)
        known = missing.intersection(self.older)
        self.recent.update((word, self.older[word]) for word in known)
        new = list(missing - known)
        self.recent.update(zip(new, self._encode(new)))
        ids = [self.recent[word] for word in words]
        for word in new:
            if len(word) > KNOWN_WORD_LENGTH:
                del self.recent[word]
        return ids

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        if self.signs_apart:
            texts = pc.replace_substring_regex(texts, SIGN_AFTER_WORD, r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        found = words.flatten().dictionary_encode()
        different = found.dictionary
        if self.any_case:
            different = pc.if_else(pc.string_is_ascii(different), pc.ascii_lower(different), different)
        ids = self._word_ids(different.to_numpy(zero_copy_only=False).tolist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        encoded = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), "<u4")).take(found.indices)
        word_ends = np.cumsum(pc.list_value_length(words).to_numpy())
        return np.split(encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_ends])[:-1]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, none of them null, as little-endian unsigned 32-bit numbers."""
        if not self.by_word:
            return [np.frombuffer(ids, "<u4") for ids in self._encode(texts.to_pylist())]
        ids = self._encode_by_word(texts)
        if self.special:
            # In any case of letters, as words may have lost theirs.
            special = pc.match_substring_regex(texts, self.special, ignore_case=True)
            for place in np.flatnonzero(special.to_numpy(zero_copy_only=False)):
                ids[place] = np.frombuffer(self._encode([texts[place].as_py()])[0], "<u4")
        return ids


@lru_cache(maxsize=1)
def text_encoder(spec: str) -> TextEncoder:
    """The encoder of a tokenizer, kept while a Python worker lives. A task has one core, so it encodes in one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(spec)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """Documents as token ids closed by id 0, cut into pieces of ``capacity`` where they are longer.

    A null text counts as empty; of repeated rows each gives its own pieces. The tokenizer file is read once on Spark's
    driver and sent to the tasks. ``keep_ids`` adds the ids as ``token_ids``.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    schema = PIECES + (", token_ids array<int>" if keep_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(spec)
        for batch in batches:
            rows, pieces = [], []
            for row, encoded in enumerate(encoder.encode(pc.fill_null(batch["text"], ""))):
                ids = np.append(encoded, np.array([END_OF_TEXT], "<u4"))
                for number, start in enumerate(range(0, len(ids), capacity)):
                    piece = ids[start : start + capacity]
                    rows.append((row, number, start, len(piece), zlib.crc32(piece)))
                    if keep_ids:
                        pieces.append(piece.astype("i4"))
            row, number, start, length, crc32 = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(row)), number.astype("i4"), start, length, crc32]
            if keep_ids:
                columns.append(pa.array(pieces, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                [c.split()[0] for c in schema.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Rows (length, first, end, sequence, offset): documents ``first`` to ``end`` of a length.

    Document ``first + i`` goes to ``sequence + i`` at ``offset``.
    """
    left = {n: c for n, c in counts.items() if c}
    placed: dict[int, int] = defaultdict(int)
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: ranges (first sequence, how many)
    free: list[int] = []  # the keys of gaps, in order
    sequences = 0

    def put(length: int, sequence: int, count: int, offset: int) -> None:
        plan.append((length, placed[length], placed[length] + count, sequence, offset))
        placed[length] += count
        left[length] -= count

    def leave(gap: int, sequence: int, count: int) -> None:
        if gap and count:
            if not gaps[gap]:
                insort(free, gap)
            gaps[gap].append((sequence, count))

    large = sorted(n for n in left if 3 * n > capacity)
    while large:
        longest = large[-1]
        fits = next((n for n in reversed(large) if n + longest <= capacity and left[n] > (n == longest)), None)
        if fits is None:
            count = left[longest]
            put(longest, sequences, count, 0)
            leave(capacity - longest, sequences, count)
        else:
            count = left[longest] // 2 if fits == longest else min(left[longest], left[fits])
            put(longest, sequences, count, 0)
            put(fits, sequences, count, longest)
            leave(capacity - longest - fits, sequences, count)
        sequences += count
        large = [n for n in large if left[n]]
    for length in sorted((n for n in left if 3 * n <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(free, length)
            if at == len(free):
                count = -(-left[length] // (capacity // length))
                leave(capacity, sequences, count)
                sequences += count
                at = bisect_left(free, length)
            gap = free[at]
            first, count = gaps[gap].pop()
            if not gaps[gap]:
                free.pop(at)
            each = min(gap // length, left[length])
            full = min(count, left[length] // each)
            leave(gap, first + full, count - full)
            for k in range(each):
                put(length, first, full, capacity - gap + k * length)
            leave(gap - each * length, first, full)
    return plan


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the sequence_id and offset of each.

    Offsets in a sequence run from 0 without gaps. Pieces are numbered per
    length inside each written part first and the parts' totals are added up
    after, so no task sees all pieces of a common length.
    """
    part = F.spark_partition_id().alias("__part")
    with arrow_batches(pieces.sparkSession, TEXT_BATCH_BYTES):
        written = shared_table(pieces.select("*", part, F.monotonically_increasing_id().alias("__row")), "pieces")
    sizes = written.groupBy("length", "__part").agg(F.count("*").alias("size"))
    before = F.coalesce(
        F.sum("size").over(
            Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    sizes = shared_table(sizes.withColumn("before", before), "piece-counts")
    counts = {r.length: r.total for r in sizes.groupBy("length").agg(F.sum("size").alias("total")).collect()}
    plan = sorted(plan_sequences(counts, capacity))
    keys = np.array([row[:2] for row in plan], dtype=np.int64).reshape(-1, 2)
    targets = np.array([row[3:] for row in plan], dtype=np.int64).reshape(-1, 2)
    span = 1 << 48
    starts = keys[:, 0] * span + keys[:, 1]

    @F.pandas_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, length.to_numpy() * span + number.to_numpy(), side="right") - 1
        return pd.DataFrame(
            {"sequence_id": targets[row, 0] + number.to_numpy() - keys[row, 1], "offset": targets[row, 1]}
        )

    own = F.row_number().over(Window.partitionBy("length", "__part").orderBy("__row")) - 1
    numbered = (
        written.withColumn("__own", own)
        .join(sizes.select("length", "__part", "before"), ["length", "__part"])
        .withColumn("__place", place("length", (F.col("__own") + F.col("before")).cast("long")))
    )
    return numbered.select(*pieces.columns, "__place.sequence_id", "__place.offset")
