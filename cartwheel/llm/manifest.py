"""A Merkle tree over a data set, with a proof for every row.

Rows are leaves of one tree per group; the groups' roots are leaves of a last
tree, whose root stands for the whole table. Every ``fanout`` consecutive
nodes become one node of the next level.

The leaves of a tree are cut into blocks of ``fanout ** block_levels``, each a
whole subtree that one task hashes. Above them blocks exchange their roots as
a butterfly: in round r, the blocks that differ only in digit r of their
number (in base ``fanout``) swap what they hold, and each of them hashes the
common parent itself. So after the last round every block holds the tree's
root and all siblings on its way up, and nothing is handed down again.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from cartwheel.llm.common import numbered, shared_table

FANOUT = 3
BLOCK_LEVELS = 8


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row as hex text; each field counts as ``bytes:value``, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def proof_digest(before: Column, after: Column) -> Column:
    """SHA-256 of all siblings of a proof, level by level and left to right."""
    siblings = F.zip_with(before, after, lambda left, right: F.concat(left, right))
    return F.sha2(F.array_join(siblings, "").cast("binary"), 256)


def folded(leaf: Column, before: Column, after: Column) -> Column:
    """The root that a leaf and the siblings of its proof lead to."""
    return F.aggregate(
        F.arrays_zip(before.alias("before"), after.alias("after")),
        leaf,
        lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]).cast("binary"), 256),
    )


def _levels(nodes: list[str], fanout: int, height: int | None) -> list[list[str]]:
    """All levels of a subtree, leaves first: ``height`` hashed ones, or as many as lead to one node."""
    levels = [nodes]
    while len(levels) <= height if height is not None else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append(
            [sha256("".join(below[k : k + fanout]).encode()).hexdigest() for k in range(0, len(below), fanout)]
        )
    return levels


def _height(blocks: int, levels: int) -> int | None:
    """A tree of one block ends where one node is left; in a larger one all blocks have full height."""
    return None if blocks == 1 else levels


def _block_tops(leaves: DataFrame, fanout: int, height: int) -> DataFrame:
    """(tree, blocks, block, top): the root of every block's subtree."""

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        first = table.slice(0, 1).select(["tree", "blocks", "block"])
        root = _levels(table["digest"].to_pylist(), fanout, _height(first["blocks"][0].as_py(), height))[-1][0]
        return first.append_column("top", pa.array([root]))

    return (
        leaves.select("tree", "blocks", "block", "number", "digest")
        .groupBy("tree", "block")
        .applyInArrow(top, "tree string, blocks bigint, block bigint, top string")
    )


def _exchange(tops: DataFrame, fanout: int) -> DataFrame:
    """(tree, block, top, before, after): every block with its tree's root and the siblings on the way to it."""
    tops = shared_table(tops, "subtree-roots")
    largest = tops.agg(F.max("blocks")).first()[0] or 1
    width = F.lit(1).cast("bigint")
    rounds = 0
    while fanout**rounds < largest:
        width = F.when(F.col("blocks") > fanout**rounds, fanout ** (rounds + 1)).otherwise(width)
        rounds += 1
    # Blocks without leaves fill a tree up to a power of the fanout, so that every block has all its partners.
    places = F.filter(
        F.array(*(F.col("block") + k * F.col("blocks") for k in range(fanout))), lambda place: place < width
    )
    none = F.array().cast("array<string>")
    state = tops.select("tree", "blocks", "top", "block", F.explode(places).alias("place")).select(
        "tree",
        "blocks",
        F.col("place").alias("block"),
        F.when(F.col("place") == F.col("block"), F.col("top")).alias("top"),
        none.alias("before"),
        none.alias("after"),
    )
    for r in range(rounds):
        step = fanout**r
        digit = F.floor(F.col("block") / step) % fanout
        groups = state.groupBy("tree", (F.col("block") - digit * step).alias("group"))
        swapped = groups.agg(
            F.sort_array(F.collect_list(F.struct("block", "blocks", "top", "before", "after"))).alias("held")
        )
        joined = lambda held: F.array_join(F.transform(held, lambda b: b["top"]), "")
        received = swapped.select("tree", "held", F.explode("held").alias("own")).select(
            "tree",
            "own.*",
            joined(F.col("held")).alias("all"),
            joined(F.filter("held", lambda b: b["block"] < F.col("own.block"))).alias("left"),
            joined(F.filter("held", lambda b: b["block"] > F.col("own.block"))).alias("right"),
        )
        grows = F.col("blocks") > step
        parent = F.when(F.col("all") != "", F.sha2(F.col("all").cast("binary"), 256))
        state = received.select(
            "tree",
            "blocks",
            "block",
            F.when(grows, parent).otherwise(F.col("top")).alias("top"),
            F.when(grows, F.concat("before", F.array("left"))).otherwise(F.col("before")).alias("before"),
            F.when(grows, F.concat("after", F.array("right"))).otherwise(F.col("after")).alias("after"),
        )
    return state.where(F.col("block") < F.col("blocks")).drop("blocks")


def _placed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """``rows`` (tree, digest, ...), sorted in their partitions, with their place in the tree and its blocks."""
    placed = numbered(rows, name)
    trees = placed.groupBy("tree").agg(F.min("number").alias("first"), F.count("*").alias("leaves"))
    # Dealt by block, so that the tasks after it share a large tree.
    return (
        placed.join(trees, "tree")
        .withColumn("number", F.col("number") - F.col("first"))
        .withColumn("block", F.floor(F.col("number") / size))
        .withColumn("blocks", F.ceil(F.col("leaves") / size))
        .drop("first", "leaves")
        .repartition("tree", "block")
    )


def _with_proofs(leaves: DataFrame, blocks: DataFrame, fanout: int, height: int) -> DataFrame:
    """Every leaf with its siblings inside the block, followed by those that the block holds."""

    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("number")
        levels = _levels(rows["digest"].to_pylist(), fanout, _height(rows["blocks"][0].as_py(), height))[:-1]
        above = {side: block[side][0].as_py() for side in ("before", "after")}
        before, after = [], []
        for leaf in range(len(rows)):
            left, right = [], []
            for nodes in levels:
                start = leaf - leaf % fanout
                left.append("".join(nodes[start:leaf]))
                right.append("".join(nodes[leaf + 1 : start + fanout]))
                leaf //= fanout
            before.append(left + above["before"])
            after.append(right + above["after"])
        rows = rows.append_column("before", pa.array(before, pa.list_(pa.string())))
        return rows.append_column("after", pa.array(after, pa.list_(pa.string())))

    texts = ArrayType(StringType())
    schema = StructType([*leaves.schema.fields]).add("before", texts).add("after", texts)
    keys = ("tree", "block")
    return leaves.groupBy(*keys).cogroup(blocks.groupBy(*keys)).applyInArrow(prove, schema)


def merkle_manifest(
    rows: DataFrame, group: str, order: str, digest: str, fanout: int = FANOUT, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """``rows`` with subroot, root, and the proof that each belongs to the table.

    Leaves are the ``digest`` column (hex text), in the order of ``order``
    within their ``group`` (null first; equal ones by digest). ``subroot`` is
    the root of the group's tree, ``root`` that of the tree over the groups
    in UTF-8 byte order, null first. ``before`` and ``after`` list, level by
    level up to ``root``, the joined digests of the siblings on either side;
    an only node has empty ones. Repeated rows are leaves of their own. An
    empty table gives an empty result.
    """
    # The first character keeps a null group apart from an empty name, and first in order.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    own = F.struct(*(F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate(rows.columns))).alias("row")
    leaves = rows.select(own, tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"))
    keys = ("tree", "order", "digest")
    size = fanout**block_levels
    leaves = _placed(leaves.repartitionByRange(*keys).sortWithinPartitions(*keys), size, "leaves").drop("order")
    blocks = shared_table(_exchange(_block_tops(leaves, fanout, block_levels), fanout), "tree-blocks")

    groups = blocks.where("block = 0").select(
        F.lit("").alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("name")
    )
    groups = _placed(groups.repartitionByRange("name").sortWithinPartitions("name"), size, "groups")
    above = _with_proofs(groups, _exchange(_block_tops(groups, fanout, block_levels), fanout), fanout, block_levels)
    above = shared_table(
        above.select(
            F.col("name").alias("tree"),
            F.col("digest").alias("subroot"),
            folded(F.col("digest"), F.col("before"), F.col("after")).alias("root"),
            F.col("before").alias("__before"),
            F.col("after").alias("__after"),
        ),
        "group-proofs",
    )
    whole = blocks.join(above, "tree").select(
        "tree",
        "block",
        F.concat("before", "__before").alias("before"),
        F.concat("after", "__after").alias("after"),
    )
    proven = _with_proofs(leaves, whole, fanout, block_levels).join(above.select("tree", "subroot", "root"), "tree")
    return proven.select(
        *(F.col(f"row.c{k}").alias(c) for k, c in enumerate(rows.columns)), "subroot", "root", "before", "after"
    )
