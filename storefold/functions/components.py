"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefold.session import checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge; the component is its smallest node.

    Two moves alternate until no edge changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. A chain of n
    nodes folds in about log n rounds, however long it is, and no step holds a
    component in one task. Null ends and self-loops are left out; repeated
    edges count once.
    """
    checkpoint_dir(edges.sparkSession)
    current = (
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
        .distinct().checkpoint()
    )
    state = _state(current)
    while state[0]:
        both = current.select("u", "v").union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hand_on(both, F.col("v") > F.col("u"), with_self=False)
        small = _hand_on(large, F.lit(True), with_self=True)
        current = small.checkpoint()
        before, state = state, _state(current)
        if state == before:
            break
    members = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return members.union(current.select("v", "v")).distinct()


def _hand_on(edges: DataFrame, who, with_self: bool) -> DataFrame:
    """Link each neighbour ``who`` selects (and the node itself) to the node's smallest neighbour."""
    least = edges.groupBy(F.col("u").alias("n")).agg(F.min("v").alias("m")).select("n", F.least("n", "m").alias("m"))
    out = edges.filter(who).join(least, F.col("u") == F.col("n")).select(F.col("v").alias("x"), "m")
    if with_self:
        out = out.union(least.select("n", "m"))
    return (
        out.filter("x != m").select(F.greatest("x", "m").alias("u"), F.least("x", "m").alias("v")).distinct()
    )


def _state(edges: DataFrame) -> tuple:
    mark = F.xxhash64("u", "v")
    row = edges.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(mark.bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    return tuple(row)
