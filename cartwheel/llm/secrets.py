"""Credentials in text: known shapes, and strings that look randomly generated.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal runs. Beyond them, every long run of encoding characters that
mixes letters and digits is tested for randomness. Its encoding (hex, base32,
single-case or mixed-case alphanumeric) is inferred from the characters, and
three tests ask how well it fits uniform draws from that alphabet:
chi-squared on the character counts, the number of runs of letters and
digits, and the serial correlation of neighbours. Random strings have
combined p-values spread evenly from 0 to 1 while names, paths and
numbered words pile up near 0. Per length class, the share of evenly spread
values estimates how many accepted strings are false, and the cut-off keeps
that share low.

Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import shared_table, text_key

# Kinds in the order in which they are listed at equal starts, with their patterns.
# Group 1 is text before the match, group 2 the match, group 3 the part whose length counts.
ASSIGNED = r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?"
PATTERNS = {
    "assign": (ASSIGNED + r"([A-Za-z0-9+/_.=-]+)", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
    "random": (r"((?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*+[0-9])(?=[0-9+/=_-]*+[A-Za-z])[A-Za-z0-9+/=_-]{20,})", 20),
}
KINDS = tuple(PATTERNS)
FALSE_SHARE = 0.05
# Combined p-values are counted in this many steps.
STEPS = 100
# Names made of words and numbers reach such values; one in ten random strings stays below as well.
LEAST_P = 0.1


def _matches(text: DataFrame, kind: str) -> DataFrame:
    """Candidate matches of one kind with their code point ranges, one row each."""
    pattern, least = PATTERNS[kind]
    # \G ties each match to the end of the one before, so the text after the last match is read once.
    lazy = F.lit(rf"(?s)\G(.*?)({pattern})")
    parts = F.arrays_zip(
        F.transform(F.regexp_extract_all("text", lazy, F.lit(1)), F.char_length).alias("gap"),
        F.regexp_extract_all("text", lazy, F.lit(2)).alias("match"),
        F.transform(F.regexp_extract_all("text", lazy, F.lit(3)), F.char_length).alias("counted"),
    )
    in_order = Window.partitionBy("doc_id", "text_key").orderBy("number")
    rows = (
        text.where(F.col("text").rlike(pattern))
        .select("doc_id", "text_key", F.posexplode(parts).alias("number", "m"))
        .select(
            "doc_id",
            "text_key",
            "number",
            F.col("m.gap").alias("gap"),
            F.char_length("m.match").alias("length"),
            F.col("m.counted").alias("counted"),
            (F.col("m.match") if kind == "random" else F.lit(None).cast("string")).alias("token"),
        )
        .distinct()
    )
    end = F.sum(F.col("gap") + F.col("length")).over(in_order)
    return (
        rows.withColumn("end", end)
        .where(F.col("counted") >= least)
        .select(
            "doc_id",
            "text_key",
            F.lit(KINDS.index(kind)).alias("kind"),
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            "token",
        )
    )


def _tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (error below 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def encoding(token: Column) -> dict[str, Column]:
    """The token without joining signs, and the size of the alphabet that it seems to be drawn from."""
    bare = F.regexp_replace(token, "[+/=_-]", "")
    size = (
        F.when(bare.rlike("^([0-9a-f]*|[0-9A-F]*)$"), 16)
        .when(bare.rlike("^[A-Z2-7]*$"), 32)
        .when(bare.rlike("^([0-9a-z]*|[0-9A-Z]*)$"), 36)
        .otherwise(62)
        .cast("double")
    )
    return {"bare": bare, "alphabet": size}


def _scored(candidates: DataFrame) -> DataFrame:
    """Candidates with a combined p-value ``p`` and a length class."""
    shaped = candidates.withColumns(encoding(F.col("token"))).where(F.char_length("bare") >= 16)
    chars = shaped.withColumn("chars", F.filter(F.split("bare", ""), lambda c: c != "")).withColumn(
        "n", F.size("chars").cast("double")
    )
    squares = F.aggregate(
        F.array_distinct("chars"),
        F.lit(0.0),
        lambda s, c: s + F.pow(F.col("n") - F.char_length(F.replace(F.col("bare"), c, F.lit(""))), F.lit(2.0)),
    )
    letter_runs = F.regexp_count("bare", F.lit("[0-9]+|[A-Za-z]+")).cast("double")
    codes = F.transform("chars", lambda c: F.ascii(F.lower(c)).cast("double") + F.when(c.rlike("[0-9]"), 75.0).otherwise(0.0))
    tested = chars.withColumns({"squares": squares, "runs": letter_runs, "codes": codes})
    mean = F.aggregate("codes", F.lit(0.0), lambda s, x: s + x) / F.col("n")
    tested = tested.withColumn("mean", mean)
    spread = F.aggregate("codes", F.lit(0.0), lambda s, x: s + (x - F.col("mean")) * (x - F.col("mean")))
    beside = F.aggregate(
        F.zip_with(
            F.slice("codes", 1, F.size("codes") - 1),
            F.slice("codes", 2, F.size("codes") - 1),
            lambda x, y: (x - F.col("mean")) * (y - F.col("mean")),
        ),
        F.lit(0.0),
        lambda s, x: s + x,
    )
    tested = tested.withColumns({"spread": spread, "beside": beside})
    n, k = F.col("n"), F.col("alphabet")
    digit_share = F.when(k == 32, 6 / k).otherwise(10 / k)
    tested = tested.withColumns({"chi": F.greatest(F.col("squares") * k / n - n, F.lit(0.0)), "digit": digit_share})
    tested = tested.withColumn("change", 2 * F.col("digit") * (1 - F.col("digit")))
    change = F.col("change")
    # The cube root of a chi-squared value is close to normal.
    bend = 2 / (9 * (k - 1))
    values = {
        "z_chi": (F.cbrt(F.col("chi") / (k - 1)) - 1 + bend) / F.sqrt(bend),
        "z_runs": F.abs((F.col("runs") - 1 - (n - 1) * change) / F.sqrt((n - 1) * change * (1 - change) + 1)),
        "z_serial": F.abs(F.coalesce(F.try_divide("beside", "spread") * F.sqrt(n), F.lit(8.0))),
    }
    tested = tested.withColumns({name: F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z)) for name, z in values.items()})
    least = F.least(_tail(F.col("z_chi")), 2 * _tail(F.col("z_runs")), 2 * _tail(F.col("z_serial")), F.lit(1.0))
    return tested.withColumn("least", least).select(
        *candidates.columns,
        (1 - F.pow(1 - F.col("least"), F.lit(3.0))).alias("p"),
        F.floor(F.log2("n")).cast("int").alias("length_class"),
    )


def _accepted(scored: DataFrame) -> DataFrame:
    """Candidates above the cut-off of their length class.

    Truly random strings fill the upper half of the p-values evenly, so twice
    that half's count estimates them all. A cut-off is allowed where what it
    accepts beyond their expected number is at most ``FALSE_SHARE``, give or
    take the standard error of that estimate, the square root of the count.
    No cut-off lies under ``LEAST_P``, however few strings there are to judge by.
    """
    step = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int")
    counted = scored.withColumn("step", step).groupBy("length_class", "step").agg(F.count("*").alias("found"))
    upward = Window.partitionBy("length_class").orderBy(F.desc("step"))
    whole = Window.partitionBy("length_class")
    true_ones = 2 * F.sum(F.when(F.col("step") >= STEPS // 2, F.col("found")).otherwise(0)).over(whole)
    cuts = (
        counted.withColumn("above", F.sum("found").over(upward))
        .withColumn("expected", true_ones * (1 - F.col("step") / STEPS))
        .where((F.col("above") - F.col("expected") <= FALSE_SHARE * F.col("above") + F.sqrt("above")) & (F.col("step") >= LEAST_P * STEPS))
        .groupBy("length_class")
        .agg((F.min("step") / STEPS).alias("cut"))
    )
    return scored.join(cuts, "length_class").where("p >= cut")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per secret: doc_id, text_key, kind (number in ``KINDS``), start and end in code points.

    Randomly generated strings that overlap a span of another kind are left
    to that kind. Null and empty texts have none. Equal rows give their spans once.
    """
    text = docs.where(F.col("text").isNotNull()).select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    base = _matches(text, "assign").union(_matches(text, "access")).union(_matches(text, "hex")).drop("token")
    base = shared_table(base, "secret-patterns")
    scored = shared_table(
        _scored(_matches(text, "random")).select("doc_id", "text_key", "kind", "start", "end", "p", "length_class"),
        "random-strings",
    )
    random = _accepted(scored).select(base.columns)
    other = base.select(*(F.col(c).alias(f"other_{c}") for c in base.columns))
    overlap = (
        random.doc_id.eqNullSafe(other.other_doc_id)
        & (random.text_key == other.other_text_key)
        & (random.start < other.other_end)
        & (other.other_start < random.end)
    )
    return base.union(random.join(other, overlap, "left_anti"))


def spans_by_document(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key and its spans (start, kind, end) in text order."""
    found = (
        secret_spans(docs)
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
        .select(F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "spans")
    )
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"))
    same = rows.doc_id.eqNullSafe(found.hit_id) & (rows.text_key == found.hit_key)
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return rows.join(found, same, "left").select("doc_id", "text_key", F.coalesce("spans", none).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in its texts replaced by ``mark``; overlapping spans become one mark."""
    found = (
        secret_spans(docs)
        .groupBy("doc_id", "text_key")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__spans"))
        .select(F.col("doc_id").alias("__doc_id"), F.col("text_key").alias("__text_key"), "__spans")
    )
    cut = F.expr(
        "aggregate(__spans, struct('' as done, 0L as at),"
        f" (s, x) -> if(x.start >= s.at, struct(concat(s.done, substring(text, int(s.at) + 1, int(x.start - s.at)), '{mark}') as done,"
        " x.end as at), struct(s.done as done, greatest(s.at, x.end) as at)),"
        " s -> concat(s.done, substring(text, int(s.at) + 1)))"
    )
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (text_key(F.col("text")) == F.col("__text_key"))
    return (
        docs.join(found, same, "left")
        .withColumn("text", F.when(F.col("__spans").isNull(), F.col("text")).otherwise(cut))
        .select(*docs.columns)
    )
