"""A hash tree over a dataset, with the proof that each row belongs to it.

Every row is a leaf.  Per source, runs of three consecutive nodes become their parent until one
node, the subroot, is left; the subroots of all sources become the root in the same way.

Leaves are dealt into blocks of consecutive ones, whose subtrees are built where the block
lies.  Then the blocks swap: in each step, the blocks of three neighbouring subtrees send each
other the digests of their subtrees, and every block hashes the common parent itself.  After the
last step each block knows its root and all digests that its proofs need from outside, so nothing
has to be handed down the tree again.  Every step is one shuffle of one digest per block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.positions import numbered
from logmill.llm.tables import store

FANOUT = 3
#: Levels of the tree inside a block; a block has at most FANOUT ** BLOCK_LEVELS leaves.
BLOCK_LEVELS = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_SCHEMA = ("doc_id LONG, leaf STRING, subroot STRING, root STRING, proof_sha256 STRING, "
                "folded_root STRING, verified BOOLEAN")


def row_digest(*values: Column) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _levels(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while FANOUT**levels < nodes:
        levels += 1
    return levels


def _siblings(nodes: list[str], i: int) -> tuple[str, str]:
    """Digests to the left and to the right of node ``i`` in its run."""
    start = i - i % FANOUT
    return "".join(nodes[start:i]), "".join(nodes[i + 1:start + FANOUT])


def _subtree(leaves: list[str], levels: int) -> list[list[str]]:
    """All levels of a block's subtree, the leaves first."""
    tree = [leaves]
    for _ in range(levels):
        nodes = tree[-1]
        tree.append([_digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)])
    return tree


def _block_nodes(block_levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        leaves, rows = batch["leaves"].to_pylist(), batch["group_rows"].to_pylist()
        nodes = [_subtree(ls, min(block_levels, _levels(n)))[-1][0] for ls, n in zip(leaves, rows)]
        yield pa.record_batch([batch["source"], batch["block"], batch["blocks"], pa.array(nodes, pa.string())],
                              ["tree", "place", "places", "node"])


def exchange(nodes: DataFrame) -> DataFrame:
    """(tree, place, top, path) for the nodes (tree, place, places, node) of several trees.

    ``top`` is what is left of the tree's ``places`` nodes.  ``path`` holds, from the bottom up, the
    digests to the left and to the right of the node and its ancestors.
    """
    most = nodes.agg(F.max("places")).first()[0] or 0
    state = nodes.withColumn("path", F.expr("CAST(array() AS ARRAY<STRUCT<left: STRING, right: STRING>>)"))
    for level in range(_levels(most)):
        size = FANOUT**level
        state = (state.withColumn("run", F.expr(f"place DIV {size * FANOUT}L * {size * FANOUT}L"))
                 .withColumn("start", F.expr(f"place DIV {size}L * {size}L")))
        # A node goes to the one at the same offset of each neighbouring subtree.  The last subtree
        # may be smaller; then its nodes serve several offsets, each the same number of them.
        own = F.expr(f"least({size}L, places - start)")
        to = [F.expr(f"run + {j * size}L") for j in range(FANOUT)]
        state = state.withColumn("own", own).withColumn("to", F.flatten(F.array(*(
            F.when(start == F.col("start"), F.array("place")).when(
                start + F.col("place") - F.col("start") < F.least(start + size, F.col("places")),
                F.sequence(start + F.col("place") - F.col("start"), F.least(start + size, F.col("places")) - 1, F.col("own")))
            .otherwise(F.expr("CAST(array() AS ARRAY<BIGINT>)")) for start in to))))
        sent = state.select("tree", "places", F.explode("to").alias("to"), "place", "start", "node", "path")
        got = sent.groupBy("tree", "to").agg(
            F.first("places").alias("places"), F.sort_array(F.collect_list(F.struct("start", "node"))).alias("run"),
            F.max(F.when(F.col("place") == F.col("to"), F.col("start"))).alias("start"),
            F.first(F.when(F.col("place") == F.col("to"), F.col("path")), ignorenulls=True).alias("path"))

        def joined(keep) -> Column:
            return F.array_join(F.transform(F.filter("run", keep), lambda n: n["node"]), "")
        # A tree that was finished at a lower level stays as it is.
        grows = F.col("places") > size
        step = F.struct(joined(lambda n: n["start"] < F.col("start")).alias("left"), joined(lambda n: n["start"] > F.col("start")).alias("right"))
        state = got.select("tree", F.col("to").alias("place"), "places",
                           F.when(grows, F.sha2(joined(lambda n: F.lit(True)), 256)).otherwise(F.col("run")[0]["node"]).alias("node"),
                           F.when(grows, F.concat("path", F.array(step))).otherwise(F.col("path")).alias("path"))
    return store(state.select("tree", "place", F.col("node").alias("top"), "path"), "tree-paths")


def _proofs(block_levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in PROOF_SCHEMA.split(", ")]
    for batch in batches:
        for block in batch.to_pylist():
            tree = _subtree(block["leaves"], min(block_levels, _levels(block["group_rows"])))
            upper = [(step["left"], step["right"]) for step in block["path"]]
            upper_proof = "".join(left + right for left, right in upper)
            inner = [[_siblings(nodes, i) for i in range(len(nodes))] for nodes in tree[:-1]]
            proofs, folded = [], []
            for i, digest in enumerate(block["claims"]):
                steps = [siblings[i // FANOUT**level] for level, siblings in enumerate(inner)]
                proofs.append(_digest("".join(left + right for left, right in steps) + upper_proof))
                for left, right in steps + upper:
                    digest = _digest(left + digest + right)
                folded.append(digest)
            n, root = len(folded), block["root"]
            columns = (block["ids"], block["leaves"], [block["subroot"]] * n, [root] * n, proofs, folded, [f == root for f in folded])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.string()] * 5, pa.bool_()))], names)


def prove(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check a claimed digest of every row against the tree of all rows.

    ``leaves`` has the columns ``doc_id``, ``source``, ``leaf`` (the row's digest when the tree is
    built) and ``claim`` (its digest now).  The result has one row for each leaf with the subroot
    of its source, the root, the digest of its siblings up to the root (``proof_sha256``), the
    root that follows from the claim and these siblings, and whether both roots agree.

    In a source, leaves ascend by ``doc_id``, null first, then by digest.  Repeated rows are leaves of
    their own.  A table without rows gives none.
    """
    order = numbered(leaves, "source", ["doc_id", "leaf"], "leaves")
    size = FANOUT**block_levels
    blocks = (order.groupBy("source", F.expr(f"position DIV {size}L").alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("position", "doc_id", "leaf", "claim"))).alias("rows"), F.first("group_rows").alias("group_rows")))
    blocks = store(blocks.select("source", "block", "group_rows", F.expr(f"(group_rows - 1) DIV {size}L + 1").alias("blocks"),
                                 F.col("rows.doc_id").alias("ids"), F.col("rows.leaf").alias("leaves"), F.col("rows.claim").alias("claims")), "leaf-blocks")
    nodes = blocks.select("source", "block", "blocks", "group_rows", "leaves").mapInArrow(
        partial(_block_nodes, block_levels), "tree STRING, place LONG, places LONG, node STRING")
    inside = exchange(store(nodes, "block-nodes"))

    subroots = inside.where("place = 0").select(F.lit(0).alias("all"), "tree", F.col("top").alias("node"))
    subroots = numbered(subroots, "all", ["tree"], "subroots")
    above = exchange(subroots.select(F.col("all").alias("tree"), F.col("position").alias("place"), F.col("group_rows").alias("places"), "node"))
    above = subroots.join(above, F.col("position") == F.col("place")).select(
        subroots["tree"].alias("of"), F.col("node").alias("subroot"), F.col("top").alias("root"), F.col("path").alias("above"))

    paths = inside.join(above, F.col("tree").eqNullSafe(F.col("of"))).select(
        "tree", "place", "subroot", "root", F.concat("path", "above").alias("path"))
    known = blocks.join(paths, F.col("source").eqNullSafe(F.col("tree")) & (F.col("block") == F.col("place")))
    return known.select("ids", "leaves", "claims", "group_rows", "path", "subroot", "root").mapInArrow(partial(_proofs, block_levels), PROOF_SCHEMA)


def dataset_manifest(docs: DataFrame, claim: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Leaf, proof and root of every document, as ``prove`` gives them.

    A document's digest covers ``doc_id``, ``source``, ``lang``, ``n_chars`` and ``text``; further columns
    don't count.  ``claim`` is the digest to be checked and defaults to the document's own.
    """
    leaf = row_digest(*map(F.col, FIELDS))
    return prove(store(docs.select("doc_id", "source", leaf.alias("leaf"), (leaf if claim is None else claim).alias("claim")), "row-digests"), block_levels)
