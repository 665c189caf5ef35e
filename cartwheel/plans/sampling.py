"""Exact-size seeded sampling of the raw log, and CSV export.

Every physical row gets a key from a seeded 64-bit hash of its file and its
position in the file, and the ``n`` rows with the smallest keys (ties broken
by file and position) form the sample: exactly ``min(n, rows)`` rows,
without replacement, every row equally likely, and the same rows again for
the same seed and input.

The sample is selected by key range. Rows are counted per slice of the key
space, which tells the slice that holds the ``n``-th key; rows in lower slices
are taken as they are, and only that slice, about a millionth of the rows, is
ordered to pick the remaining few.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.sources.warehouse import Warehouse

# The key space is cut into 2^SLICE_BITS slices of equal width.
SLICE_BITS = 20


def _keyed(raw: DataFrame, seed: int, root: str) -> DataFrame:
    """Rows with their key; files are named by their path below ``root``, so a moved table gives the same keys."""
    file = F.col("_metadata.file_path")
    inside = F.substring_index(file, f"/{root.rstrip('/').rsplit('/', 1)[-1]}", -1) if root else file
    return raw.select(
        *raw.columns,
        F.xxhash64(F.lit(seed), inside, F.col("_metadata.row_index")).alias("_key"),
        file.alias("_file"),
        F.col("_metadata.row_index").alias("_pos"),
    ).withColumn("_slice", F.shiftright("_key", 64 - SLICE_BITS))


def sample_exact(raw: DataFrame, n: int, seed: int, wh: Warehouse | None = None, root: str = "") -> DataFrame:
    """``min(n, rows)`` rows of ``raw``, read from the table at ``root``."""
    keyed = _keyed(raw, seed, root)
    upto = F.sum("rows").over(Window.orderBy("_slice"))
    slices = keyed.groupBy("_slice").agg(F.count("*").alias("rows")).withColumn("upto", upto)
    cut = slices.where(F.col("upto") >= n).orderBy("_slice").first()
    if cut is None:
        sample = keyed
    else:
        rest = keyed.where(F.col("_slice") == cut["_slice"]).orderBy("_key", "_file", "_pos")
        sample = keyed.where(F.col("_slice") < cut["_slice"]).unionByName(rest.limit(n - cut["upto"] + cut["rows"]))
    sample = sample.select(*raw.columns)
    if wh is not None:
        wh.checkpoint_dir()
        sample = sample.checkpoint()
    return sample


def _same_path(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return os.path.normpath(p[len("file:") :] if p.startswith("file:") else p)

    na, nb = norm(a), norm(b)
    return na == nb or na.startswith(nb + os.sep) or nb.startswith(na + os.sep)


def export_sample(sample: DataFrame, path: str, forbidden=()) -> None:
    """Write ``sample`` as CSV with a header and no index column.

    Refuses to write over (or inside) any of the ``forbidden`` input paths.
    Values are written as stored: no trimming of spaces, and nulls kept
    apart from empty strings.
    """
    for other in forbidden:
        if _same_path(path, other):
            raise ValueError(f"refusing to export over the input {other}")
    (
        sample.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
