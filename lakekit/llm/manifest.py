"""Merkle manifest of a dataset: one digest for all rows, and for every row a proof that leads to it.

Rows are leaves. Those of one group form a tree by their order, and the groups'
roots form the tree above. Digests travel by time-forward processing: a node's
label orders it after its children, a priority queue ordered by label holds
what children have sent, and a node takes its turn when its label comes up. A
task works through the queue of one block of a tree, a few levels high; what
lies above goes through Spark's shuffle, so no task holds a whole tree. A sweep in
reversed order then hands every node the part of the proof that lies above it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakekit.llm.storage import stored
from lakekit.operators.keys import sequence_key

#: Children of a full node.
ARITY = 8
#: Levels that one task works through: a block has up to 8 ** 4 leaves.
LEVELS = 4
#: What a row's digest covers.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_PROOF = "array<struct<left:string,right:string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of the columns' values: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""

    def framed(column: str | Column) -> Column:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns)), 256)


def _digest(run: list[str]) -> str:
    return sha256("".join(run).encode()).hexdigest()


def send_up(digests: list[str], height: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The digest at the top of a block, and the children's digests of each inner node by its label (level, place)."""
    queue = [((1, i // ARITY), i, digest) for i, digest in enumerate(digests)] if height else []
    children: dict[tuple[int, int], list[str]] = {}
    top = digests[0]
    while queue:
        label, run = queue[0][0], []
        while queue and queue[0][0] == label:
            run.append(heappop(queue)[2])
        children[label], top = run, _digest(run)
        if label[0] < height:
            heappush(queue, ((label[0] + 1, label[1] // ARITY), label[1], top))
    return top, children


def send_down(children: dict[tuple[int, int], list[str]], height: int, above: list[tuple[str, str]]) -> list[list[tuple[str, str]]]:
    """Each leaf's proof, given that of the block's top: per level the digests left and right of its own."""
    inbox = {(height, 0): above}
    for level, place in sorted(children, reverse=True):
        run, suffix = children[level, place], inbox.pop((level, place))
        for i in range(len(run)):
            inbox[level - 1, place * ARITY + i] = [("".join(run[:i]), "".join(run[i + 1 :])), *suffix]
    return [inbox[0, i] for i in range(len(inbox))]


def _ordered(block: pa.Table) -> tuple[pa.Table, list[str], int]:
    block = block.take(np.argsort(block["at"].to_numpy(), kind="stable"))
    return block, block["digest"].to_pylist(), min(LEVELS, block["depth"][0].as_py())


def _blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("at") / ARITY**LEVELS))


def _tops(nodes: DataFrame) -> DataFrame:
    """The nodes that head the blocks of these."""

    def up(block: pa.Table) -> pa.Table:
        block, digests, height = _ordered(block)
        tree, depth, at = (block[name][0].as_py() for name in ("tree", "depth", "block"))
        return pa.table({"tree": [tree], "depth": [depth - height], "at": [at], "digest": [send_up(digests, height)[0]]})

    narrow = _blocks(nodes.select("tree", "depth", "at", "digest"))
    return narrow.groupBy("tree", "block").applyInArrow(up, "tree long, depth long, at long, digest string")


def _with_proofs(nodes: DataFrame, heads: DataFrame) -> DataFrame:
    """The nodes with their ``proof`` and their tree's ``subroot``, from those of the nodes that head their blocks."""

    def down(block: pa.Table, head: pa.Table) -> pa.Table:
        block, digests, height = _ordered(block)
        above = [(step["left"], step["right"]) for step in head["proof"][0].as_py()]
        proofs = send_down(send_up(digests, height)[1], height, above)
        steps = [step for proof in proofs for step in proof]
        sides = [pa.array([step[side] for step in steps], pa.string()) for side in (0, 1)]
        ends = np.cumsum([0, *map(len, proofs)]).astype(np.int32)
        proof = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(sides, fields=list(_STEP)))
        subroot = pa.array([head["subroot"][0].as_py()] * len(proofs), pa.string())
        return block.drop_columns("block").append_column("proof", proof).append_column("subroot", subroot)

    layout = T.StructType([*nodes.schema.fields, *T.StructType.fromDDL(f"proof {_PROOF}, subroot string").fields])
    pairs = _blocks(nodes).groupBy("tree", "block").cogroup(heads.groupBy("tree", "block"))
    return pairs.applyInArrow(down, layout)


def _layers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Nodes to hand proofs to, from the leaves up, and the tops of their trees."""
    depth = nodes.agg(F.max("depth")).first()[0] or 0
    layers = [nodes]
    for _ in range(max(1, -(-depth // LEVELS))):
        layers.append(stored(_tops(layers[-1]), "manifest-nodes"))
    return layers[:-1], layers[-1]


def _hand_down(layers: list[DataFrame], heads: DataFrame) -> DataFrame:
    for layer in reversed(layers):
        found = _with_proofs(layer, heads)
        heads = found.select("tree", F.col("at").alias("block"), "proof", "subroot") if layer is not layers[0] else found
    return heads


def _depth(size: Column) -> Column:
    """Levels above ``size`` leaves: as many as ``size - 1`` has digits to the base of the arity."""
    return F.when(size > 1, F.length(F.conv((size - 1).cast("string"), 10, ARITY))).otherwise(0).cast("long")


def row_proofs(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", columns: Sequence[str] = COLUMNS, keep: Mapping[str, Column] | None = None) -> DataFrame:
    """Per row: its id, the columns of ``keep``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Within a group, leaves ascend by id, those without one first; rows that share
    an id follow their digests. Null is a group of its own and the first; groups
    ascend by their text's bytes. While more than one node remains, every eight
    consecutive ones become the digest of theirs joined. ``proof`` lists per
    level the joined digests to the left and right of the way up, from the leaf to the
    root over all groups. An empty table has no rows and no root. ``keep`` takes
    expressions over the input's columns; other columns aren't read.
    """
    kept = F.struct(F.col(id_col).alias("id"), *[value.alias(f"keep_{name}") for name, value in (keep or {}).items()])
    leaves = stored(rows.select(F.col(group_col).alias("grp"), kept.alias("kept"), row_digest(columns).alias("digest")), "manifest-leaves")
    numbered = sequence_key(leaves, ["grp", "kept.id", "digest"], "nth", start=0)
    groups = numbered.groupBy("grp").agg(F.min("nth").alias("first"), _depth(F.count("*")).alias("depth"))
    groups = stored(sequence_key(groups, ["first"], "tree", start=0), "manifest-groups")
    own = groups.withColumnRenamed("grp", "name")
    leaves = numbered.join(own, F.col("grp").eqNullSafe(F.col("name"))).select(
        "tree", "depth", (F.col("nth") - F.col("first")).alias("at"), "digest", "kept"
    )
    layers, subroots = _layers(leaves)
    depth = groups.agg(_depth(F.count("*"))).first()[0]
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(depth).alias("depth"), F.col("tree").alias("at"), "digest")
    top_layers, roots = _layers(tops)
    head = roots.select("tree", F.col("at").alias("block"), F.array().cast(_PROOF).alias("proof"), F.col("digest").alias("subroot"))
    group_proofs = _hand_down(top_layers, head).select(
        F.col("at").alias("tree"), F.lit(0).cast("long").alias("block"), "proof", F.col("digest").alias("subroot")
    )
    root = roots.select("digest").first()
    return _hand_down(layers, stored(group_proofs, "manifest-groups")).select(
        F.col("kept.id").alias(id_col),
        *[F.col(f"kept.keep_{name}").alias(name) for name in keep or {}],
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root[0] if root else None).cast("string").alias("root"),
        "proof",
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to along a proof."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["left"], own, step["right"]), 256))


def audit_rows(rows: DataFrame, now: Mapping[str, str], id_col: str = "doc_id", group_col: str = "lang", columns: Sequence[str] = COLUMNS) -> DataFrame:
    """Check rows against the manifest of their former values.

    ``now`` names, for columns whose values may have changed, the column that
    holds the present value. Per row: id, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (of all digests in the proof), ``folded_root`` (that of the
    present values along the former proof) and ``verified``, whether both roots agree.
    """
    present = row_digest([now.get(c, c) for c in columns])
    proofs = row_proofs(rows, id_col, group_col, columns, {"present": present})
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    found = proofs.select(
        id_col, "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("present"), F.col("proof")).alias("folded_root")
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
