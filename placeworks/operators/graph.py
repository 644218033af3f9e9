"""Connected components by contraction.

Each round points every node at its smallest neighbour, follows the pointers to their roots and
replaces the edges by edges between roots. Nodes that still have an edge at least halve per round,
and pointer chains halve per jump, so a chain of n nodes takes on the order of log n rounds. Every
step reads tables written below the shared work folder: a lost executor replays one step, and both
sides of each join are shuffled, which lets adaptive execution split a node that most edges touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeworks.session import new_run_dir, stored


def _find_roots(parents: DataFrame, run_dir: str, name: str) -> DataFrame:
    """Follow (node, root) pointers until every root points at itself."""
    jump = 0
    while True:
        up = parents.select(F.col("node").alias("_via"), F.col("root").alias("_next"))
        jumped = parents.join(up, F.col("root") == F.col("_via"), "left").select(
            "node", F.coalesce("_next", "root").alias("root"), (F.col("_next") < F.col("root")).alias("_moved"))
        jumped = stored(jumped, f"{run_dir}/{name}_jump_{jump}")
        if jumped.filter("_moved").isEmpty():
            return parents
        parents, jump = jumped.select("node", "root"), jump + 1


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (node, root) per node that has an edge to another node; root is the component's smallest node.

    ``edges`` has two columns of one orderable type. Repeated edges, loops and edges with a NULL end
    are allowed and count for nothing.
    """
    run_dir = new_run_dir(edges.sparkSession, "components")
    a, b = edges.columns
    edges = stored(edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                   .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b")))
                   .distinct(), f"{run_dir}/edges_0")
    levels: list[DataFrame] = []
    while not edges.isEmpty():
        n = len(levels)
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        parents = stored(nearest.select("node", F.least("node", "root").alias("root")), f"{run_dir}/parents_{n}")
        roots = _find_roots(parents, run_dir, f"roots_{n}")
        levels.append(roots)
        of_a = roots.select(F.col("node").alias("a"), F.col("root").alias("_ra"))
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("_rb"))
        merged = edges.join(of_a, "a").join(of_b, "b").filter(F.col("_ra") != F.col("_rb"))
        edges = stored(merged.select(F.least("_ra", "_rb").alias("a"), F.greatest("_ra", "_rb").alias("b")).distinct(),
                       f"{run_dir}/edges_{n + 1}")
    if not levels:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = levels[0]
    for level in levels[1:]:
        up = level.select(F.col("node").alias("_via"), F.col("root").alias("_next"))
        result = result.join(up, F.col("root") == F.col("_via"), "left").select(
            "node", F.coalesce("_next", "root").alias("root"))
    return stored(result, f"{run_dir}/result")
