"""Graph questions over registry catalogs: reachability, cycles, faults and the
set of models an output needs.

A registry is one small document (a few dozen models), so each registry's
dependency graph is walked as one group: the edges are shuffled by registry
and a grouped pandas function follows them.  One shuffle answers
reachability, cycle membership and depth for every model of every registry.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.features import FEATURE_TABLE_COLUMNS

GRAPH_SCHEMA = "registry string, model_id string, ancestor_id string, depth int, in_cycle boolean"


def _walk_registry(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ancestors, cycle membership and depth of every model of one registry.

    Rows in: ``registry, model_id, parent_id`` (parent NULL for a bare model
    row).  Rows out: one per (model, ancestor) pair, and one per model with
    ``ancestor_id`` NULL carrying ``depth`` (longest parent path to a model
    without parents; NULL inside or above a cycle) and ``in_cycle``.
    """
    registry = pdf["registry"].iloc[0]
    parents: dict[str, set[str]] = {}
    for m, p in zip(pdf["model_id"], pdf["parent_id"]):
        parents.setdefault(m, set())
        if p is not None and not pd.isna(p):
            parents[m].add(p)
            parents.setdefault(p, set())
    reach: dict[str, set[str]] = {}
    for m in parents:
        seen: set[str] = set()
        stack = list(parents[m])
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(parents.get(x, ()))
        reach[m] = seen
    depth: dict[str, int | None] = {}

    def depth_of(m: str) -> int | None:
        if m in depth:
            return depth[m]
        if m in reach[m]:
            depth[m] = None
            return None
        ds = [depth_of(p) for p in parents[m]]
        depth[m] = None if any(d is None for d in ds) else 1 + max(ds, default=-1)
        return depth[m]

    rows = []
    for m in parents:
        rows.append((registry, m, None, depth_of(m), m in reach[m]))
        rows.extend((registry, m, a, None, None) for a in sorted(reach[m]))
    return pd.DataFrame(rows, columns=["registry", "model_id", "ancestor_id", "depth", "in_cycle"])


def model_graph(models: DataFrame, edges: DataFrame) -> DataFrame:
    """Walk every registry's known-parent edges (see :func:`_walk_registry`)."""
    known = edges.filter(F.col("parent_known")).select("registry", "model_id", "parent_id")
    bare = models.select("registry", "model_id", F.lit(None).cast("string").alias("parent_id"))
    return known.unionByName(bare).groupBy("registry").applyInPandas(_walk_registry, GRAPH_SCHEMA)


def cyclic_models(models: DataFrame, edges: DataFrame) -> DataFrame:
    """(registry, model_id) of models that can reach themselves."""
    g = model_graph(models, edges)
    return g.filter(F.col("ancestor_id").isNull() & F.col("in_cycle")).select("registry", "model_id")


def registry_validation(
    models: DataFrame,
    inputs: DataFrame,
    edges: DataFrame,
    feature_columns: list[str] = FEATURE_TABLE_COLUMNS,
) -> DataFrame:
    """Faults that stop training or scoring: cycles, unknown parents, unknown inputs."""
    cycles = cyclic_models(models, edges).select(
        "registry", "model_id", F.lit("cycle").alias("issue"), F.lit(None).cast("string").alias("detail")
    )
    unknown_parent = edges.filter(~F.col("parent_known")).select(
        "registry", "model_id", F.lit("unknown_parent").alias("issue"), F.col("parent_id").alias("detail")
    )
    unknown_input = inputs.filter(
        ~F.col("from_model") & ~F.col("input_name").isin(feature_columns)
    ).select(
        "registry", "model_id", F.lit("unknown_input").alias("issue"), F.col("input_name").alias("detail")
    )
    return cycles.unionByName(unknown_parent).unionByName(unknown_input).distinct()


def required_models(
    models: DataFrame,
    edges: DataFrame,
    requests: DataFrame,
    owners: DataFrame,
) -> DataFrame:
    """Models each request needs: output owners and all their known ancestors.

    ``requests`` has (registry, application_id, output_name).  ``depth`` is the
    longest parent path from a model to a model without known parents.
    Registries with a cycle give no rows.
    """
    g = model_graph(models, edges)
    per_model = g.filter(F.col("ancestor_id").isNull())
    bad = per_model.filter(F.col("in_cycle")).select("registry").distinct()
    owned = requests.join(owners, ["registry", "output_name"]).select(
        "registry", "application_id", "model_id"
    )
    ancestors = owned.join(
        g.filter(F.col("ancestor_id").isNotNull()).select("registry", "model_id", "ancestor_id"),
        ["registry", "model_id"],
    ).select("registry", "application_id", F.col("ancestor_id").alias("model_id"))
    needed = owned.unionByName(ancestors).distinct()
    return (
        needed.join(bad, "registry", "left_anti")
        .join(per_model.select("registry", "model_id", "depth"), ["registry", "model_id"], "left")
        .select(
            "registry",
            "application_id",
            "model_id",
            F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        )
    )
