"""A trie of the turns that conversations begin with, by ROLLUP over columns of turn ids.

Conversations that start with the same turns share the nodes of a tree: a node of
depth d stands for one sequence of d turns. Its members are all conversations that
start with it. A language model that keeps what it computed for a node need not
read its text again for every member.

Each conversation is cut into blocks of ``BLOCK`` turns, and the ids of a block's
turns stand in columns side by side. One ROLLUP over these columns gathers the
members of all prefixes together; ``grouping_id`` tells a prefix's length. Further
blocks are grouped together with the node at which the block before them ended. A node's
key combines the ids of its turns, each mixed with its position, so that all blocks
of all conversations are grouped in one step, however long they are.

What lies below a node is summed without walking the tree. Each node belongs to its
smallest member, which therefore owns all deeper nodes on its path too. A second
ROLLUP adds up what the members own in all; what an owner has above the node is
taken off again.

Defined results: turns are ordered by number, nulls first. Turns with the same
number are ordered by a hash of their contents. A null role or text is empty. Rows
without a conversation id are left out. Repeated rows are turns of their own. Without
conversations there are no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartload.session import save_table

BLOCK = 8
ID_CHUNK_BITS = 12  # up to 4096 ids are joined to one string before hashing

_SLOTS = [f"t{i}" for i in range(1, BLOCK + 1)]
_KEY = ["key_a", "key_b"]  # 128 bits, so that different prefixes don't meet by chance


def _blocks(turns: DataFrame, members: DataFrame | None) -> DataFrame:
    """One row for each block of up to ``BLOCK`` turns of a conversation, and one for each conversation without turns."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ids = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.length(text).alias("n_chars"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(text, role, F.lit(1)).alias("b"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    placed = ids.select(
        "conv_id", "n_chars", F.row_number().over(order).alias("place"), F.count("*").over(whole).alias("n_turns"), "a", "b"
    ).withColumns({"a": F.xxhash64("place", "a"), "b": F.xxhash64("b", "place")})
    before = whole.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        "conv_id", "n_turns", F.floor((F.col("place") - 1) / BLOCK).alias("block"),
        F.struct(
            "place", "a", "b", "n_chars",
            F.coalesce(F.bit_xor("a").over(before), F.lit(0)).alias("before_a"),
            F.coalesce(F.bit_xor("b").over(before), F.lit(0)).alias("before_b"),
        ).alias("turn"),
    )
    rows = placed.groupBy("conv_id", "n_turns", "block").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    slot = [F.get("turns", F.lit(i)) for i in range(BLOCK)]
    rows = rows.select(
        "conv_id", "n_turns", "block", slot[0]["before_a"].alias("prior_a"), slot[0]["before_b"].alias("prior_b"),
        *(F.when(s.isNotNull(), F.struct(s["a"].alias("a"), s["b"].alias("b"), s["n_chars"].alias("n_chars"))).alias(name)
          for s, name in zip(slot, _SLOTS)),
    )
    if members is None:
        return rows
    silent = members.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    silent = silent.join(turns.select("conv_id"), "conv_id", "left_anti")
    nothing = {"n_turns": F.lit(0), "block": F.lit(0), "prior_a": F.lit(0), "prior_b": F.lit(0)}
    return rows.unionByName(silent.withColumns(nothing), allowMissingColumns=True)


def _keys(turns: list[Column]) -> list[Column]:
    """The key of the node that follows the prior node by some turns, nulls being none."""
    return [
        reduce(lambda key, turn: key.bitwiseXOR(F.coalesce(turn[half], F.lit(0))), turns, F.col(f"prior_{half}"))
        for half in "ab"
    ]


def _roll_up(blocks: DataFrame, sums: str) -> DataFrame:
    """Aggregates over the members of every prefix, with the prefix's key, depth and last turn."""
    slots = ", ".join(_SLOTS)
    rolled = blocks.sparkSession.sql(
        f"""
        SELECT block, prior_a, prior_b, {slots}, {BLOCK} - bit_count(grouping_id()) AS length, {sums}
        FROM {{blocks}}
        GROUP BY block, prior_a, prior_b, ROLLUP ({slots})
        """,
        blocks=blocks,
    )
    turns = [F.col(s) for s in _SLOTS]
    last = F.get(F.array(*turns), F.col("length") - 1)
    # Conversations that are shorter than a prefix are grouped under a null turn. A further block's
    # empty prefix is the last node of the block before it.
    real = F.when(F.col("length") == 0, F.col("block") == 0).otherwise(last.isNotNull())
    a, b = _keys(turns)
    return rolled.where(real).withColumns({
        "key_a": a, "key_b": b, "last": last, "depth": F.col("block") * BLOCK + F.col("length"),
    }).drop("block", "prior_a", "prior_b", "length", *_SLOTS)


def _trie(blocks: DataFrame) -> DataFrame:
    nodes = save_table(
        _roll_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest").select(
            *_KEY, "depth", "conv_id", "n_convs",
            F.when(F.col("depth") > 0, F.col("key_a").bitwiseXOR(F.col("last.a"))).alias("parent_a"),
            F.when(F.col("depth") > 0, F.col("key_b").bitwiseXOR(F.col("last.b"))).alias("parent_b"),
            (F.coalesce(F.col("last.n_chars"), F.lit(0)) * (F.col("n_convs") - 1)).alias("saved"),
            (F.col("longest") == F.col("depth")).cast("bigint").alias("leaf"),
        ),
        "trie-nodes",
    )
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    below = _roll_up(blocks.join(owned, "conv_id"), "sum(saved) AS all_saved, sum(leaves) AS all_leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"))
    parents = nodes.select(
        F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return (
        nodes.withColumns({
            "saved_above": F.coalesce(F.sum("saved").over(above), F.lit(0)),
            "leaves_above": F.coalesce(F.sum("leaf").over(above), F.lit(0)),
        })
        .join(below.select(*_KEY, "all_saved", "all_leaves"), _KEY)
        .join(children.agg(F.count("*").alias("n_children")), _KEY, "left")
        # Most nodes may have the same parent: a skewed join, which adaptive execution splits.
        .join(parents, ["parent_a", "parent_b"], "left")
        .select(
            *_KEY, "conv_id", "depth", "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            (F.col("all_leaves") - F.col("leaves_above")).alias("n_leaves"),
            (F.col("all_saved") - F.col("saved_above")).alias("saved_tokens"),
        )
    )


def _ends(blocks: DataFrame) -> DataFrame:
    last = blocks.where(F.col("block") == F.floor((F.greatest("n_turns", F.lit(1)) - 1) / BLOCK))
    a, b = _keys([F.col(s) for s in _SLOTS])
    return last.select(a.alias("key_a"), b.alias("key_b"), "conv_id")


def build_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has the columns conv_id, turn, role and text; others are ignored. ``members``
    may name further conversations (conv_id), which need not have turns. Both results carry
    the nodes' keys, ``key_a`` and ``key_b``. A node is also identified by its smallest
    member and its depth.
    """
    blocks = save_table(_blocks(turns, members), "trie-blocks")
    return _trie(blocks), _ends(blocks)


def digest_ids(groups: DataFrame, keys: list[str], ids: str, out: str) -> DataFrame:
    """Per key: the SHA-256 of its whole-number ids in ascending order, joined by commas.

    Ids are joined in chunks first. A task then reads the chunks of a key in order
    and never holds more than a batch of them, however many ids the key has.
    """
    chunks = groups.groupBy(*keys, F.shiftright(ids, ID_CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.sort_array(F.collect_list(ids)).cast("array<string>"), ",").alias("ids")
    )
    ordered = chunks.repartition(*keys).sortWithinPartitions(*keys, "chunk").select(*keys, "ids")
    schema = ordered.select(*keys, F.lit("").alias(out)).schema
    types = to_arrow_schema(schema)

    def table(rows: list[list]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(types.names, row)) for row in rows], types)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for *key, text in zip(*(column.to_pylist() for column in batch.columns)):
                if key == current:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append([*current, state.hexdigest()])
                current, state = key, hashlib.sha256(text.encode())
            yield table(done)
        if state:
            yield table([[*current, state.hexdigest()]])

    return ordered.mapInArrow(digest, schema)


def trie_report(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every node with its place in the trie, the text it saves, and a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, members)
    digests = digest_ids(ends, _KEY, "conv_id", "ends_sha256")
    return nodes.join(digests, _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
