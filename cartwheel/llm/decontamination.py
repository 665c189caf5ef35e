"""Removal of benchmark passages from a training corpus.

A passage counts as leaked where 13 consecutive words of a benchmark item
stand in a document. Such a window always covers a whole block when the
document is cut into blocks of 7 words, so only a seventh of its word
positions are looked up in the hash set of benchmark 7-grams. Each hit
carries its neighbouring blocks and is verified word by word to both sides.

Everything is DataFrame expressions; the text never leaves the JVM and is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import SEPARATORS, ascii_lower, shared_table, text_key

WINDOW_WORDS = 13
# Benchmark n-grams up to this many rows are broadcast; beyond, both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def normalised(text: Column) -> Column:
    """Lower-case words, each followed by one space; empty without words."""
    lower = ascii_lower(F.coalesce(text, F.lit("")))
    return F.ltrim(F.regexp_replace(F.concat(lower, F.lit(" ")), SEPARATORS, " "))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, " "), lambda w: w != "")


def benchmark_grams(items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Distinct n-grams of the items with the words beside them and the items that hold them.

    ``need`` is the window length that a match must reach: 13 words, or all
    of a shorter item. ``gram_words`` is (need + 1) / 2, so that each window
    covers an aligned block of that size.
    """
    words = items.select("item_id", _words(normalised(F.col("text"))).alias("words")).where(F.size("words") > 0)
    sized = words.withColumn("need", F.least(F.size("words"), F.lit(window))).withColumn(
        "gram_words", F.expr("cast((need + 1) div 2 as int)")
    )
    placed = sized.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("gram_words"))))
    before = F.expr("slice(words, greatest(at - (need - gram_words), 0) + 1, least(at, need - gram_words))")
    after = F.expr("slice(words, at + gram_words + 1, need - gram_words)")
    gram = F.expr("slice(words, at + 1, gram_words)")
    return (
        placed.select(
            "item_id",
            "need",
            "gram_words",
            F.concat(F.array_join(gram, " "), F.lit(" ")).alias("gram"),
            F.reverse(before).alias("before"),
            after.alias("after"),
        )
        .groupBy("gram_words", "need", "gram", "before", "after")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )


def _run(mine: str, theirs: str) -> Column:
    """How many leading words of two arrays agree."""
    return F.expr(
        f"aggregate(zip_with({mine}, {theirs}, (x, y) -> coalesce(x = y, false)), struct(0 as n, true as go),"
        " (s, same) -> struct(s.n + int(s.go and same) as n, s.go and same as go), s -> s.n)"
    )


def leaked_runs(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Word ranges [start, end) of documents that repeat benchmark windows.

    One row per (doc_id, text key, range) with the items concerned.
    """
    grams = shared_table(benchmark_grams(items, window), "benchmark-grams")
    if grams.count() <= BROADCAST_ROWS:
        grams = F.broadcast(grams)
    sizes = sorted(r.gram_words for r in grams.select("gram_words").distinct().collect())
    text = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), normalised(F.col("text")).alias("text"))
    hits = None
    for size in sizes:
        blocks = F.regexp_extract_all("text", F.lit(f"(?:[^ ]++ ){{1,{size}}}"), F.lit(0))
        beside = F.expr(
            "transform(blocks, (b, i) -> struct(b as gram, i as block,"
            " if(i > 0, blocks[i - 1], '') as left, if(i + 1 < size(blocks), blocks[i + 1], '') as right))"
        )
        found = (
            text.withColumn("blocks", blocks)
            .select("doc_id", "text_key", F.explode(beside).alias("b"))
            .select("doc_id", "text_key", "b.*")
            .join(grams.where(F.col("gram_words") == size), "gram")
        )
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        hits = text.select("doc_id", "text_key").where("false").crossJoin(grams.where("false")).select(
            "*", F.lit(0).alias("block"), F.lit("").alias("left"), F.lit("").alias("right")
        )
    sides = hits.withColumn("left_words", F.reverse(_words(F.col("left")))).withColumn(
        "right_words", _words(F.col("right"))
    )
    return (
        sides.withColumn("back", _run("left_words", "before"))
        .withColumn("ahead", _run("right_words", "after"))
        .where("back + gram_words + ahead >= need")
        .select(
            "doc_id",
            "text_key",
            F.expr("cast(block * gram_words - back as int)").alias("start"),
            F.expr("cast((block + 1) * gram_words + ahead as int)").alias("end"),
            "items",
        )
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, n_words, n_hit, item_ids and contaminated.

    ``n_hit`` counts the words inside leaked windows, ``item_ids`` lists the
    items whose windows occur. A document is contaminated when at least one
    word in twenty is hit. Null and wordless texts have no words and no hits;
    rows repeating a doc_id are judged by their own text.
    """
    runs = shared_table(leaked_runs(docs, items, window), "leaked-runs")
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    seen = F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", seen))
    ranges = runs.select("doc_id", "text_key", "start", "end").distinct()
    covered = (
        ranges.withColumn("new", new).groupBy("doc_id", "text_key").agg(F.sum("new").alias("n_hit"))
    )
    named = (
        runs.select("doc_id", "text_key", F.explode("items").alias("item"))
        .distinct()
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("item").alias("item_ids"))
    )
    hit = covered.join(named, _same_row(covered, named)).select(
        covered.doc_id.alias("hit_id"), covered.text_key.alias("hit_key"), "n_hit", "item_ids"
    )
    n_words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    all_rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), n_words.cast("long").alias("n_words"))
    return all_rows.join(
        hit, all_rows.doc_id.eqNullSafe(hit.hit_id) & (all_rows.text_key == hit.hit_key), "left"
    ).select(
        "doc_id",
        "text_key",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        F.coalesce(20 * F.col("n_hit") >= F.col("n_words"), F.lit(False)).alias("contaminated"),
    )


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a.doc_id.eqNullSafe(b.doc_id) & (a.text_key == b.text_key)


def remove_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay."""
    bad = (
        contamination(docs, items, window)
        .where("contaminated")
        .select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"))
        .distinct()
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (text_key(F.col("text")) == F.col("__text_key"))
    return docs.join(bad, same, "left_anti")


def remove_leaked_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with leaked words, and the separators after them, cut out of the texts."""
    runs = (
        leaked_runs(docs, items, window)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("__runs"))
        .select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"), "__runs")
    )
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    other = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all("text", F.lit(f"{word}++{other}*+"), F.lit(0))
    lead = F.regexp_extract("text", f"^{other}*+", 0)
    kept = F.filter(pieces, lambda _, i: ~F.exists("__runs", lambda r: (r["start"] <= i) & (i < r["end"])))
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (text_key(F.col("text")) == F.col("__text_key"))
    cut = F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(kept, "")))
    return docs.join(runs, same, "left").withColumn("text", cut).select(*docs.columns)
