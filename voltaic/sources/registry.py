"""Model registries: JSON-LD documents whose ``@graph`` declares models and
applications.  Each document is parsed once into VARIANT and split into
catalog tables.  Field values sit in ``{type, value}`` wrappers, except
``dependsOn``, whose ``object`` is a string or a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_PREFIX = "urn:ngsi-ld:MLModel:"


def _v(item: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(item, path, kind)


def registry_items(registries: DataFrame) -> DataFrame:
    """One row per ``@graph`` item: registry, position, id, type and the item."""
    graph = F.try_variant_get(F.try_parse_json("document"), "$['@graph']", "array<variant>")
    items = registries.select("registry", F.posexplode(graph).alias("graph_pos", "item"))
    return items.select(
        "registry",
        F.col("graph_pos").cast("int").alias("graph_pos"),
        _v(F.col("item"), "$.id", "string").alias("item_id"),
        _v(F.col("item"), "$.type", "string").alias("item_type"),
        "item",
    )


def registry_models(registries: DataFrame) -> DataFrame:
    """Every ``MLModel`` item with outputs, scaler flag and recorded metrics."""
    items = registry_items(registries).filter(F.col("item_type") == "MLModel")
    item = F.col("item")
    outputs = F.transform(
        _v(item, "$.outputs.value", "array<variant>"), lambda o: _v(o, "$.name", "string")
    )
    return items.select(
        "registry",
        F.col("item_id").alias("model_id"),
        _v(item, "$.name.value", "string").alias("name"),
        _v(item, "$.modelType.value", "string").alias("model_type"),
        _v(item, "$.modelPath.value", "string").alias("model_path"),
        _v(item, "$.scalerPath", "variant").isNotNull().alias("has_scaler"),
        F.coalesce(outputs, F.array().cast("array<string>")).alias("outputs"),
        _v(item, "$.metrics.value.r2_score", "double").alias("r2_score"),
        _v(item, "$.metrics.value.mae", "double").alias("mae"),
        _v(item, "$.metrics.value.trainingSamples", "bigint").alias("training_samples"),
        "graph_pos",
    )


def registry_inputs(registries: DataFrame) -> DataFrame:
    """Each model's declared inputs in order, with source, model flag and kind."""
    items = registry_items(registries).filter(F.col("item_type") == "MLModel")
    inputs = items.select(
        "registry",
        F.col("item_id").alias("model_id"),
        F.posexplode(_v(F.col("item"), "$.inputs.value", "array<variant>")).alias("position", "inp"),
    )
    source = _v(F.col("inp"), "$.source", "string")
    from_model = F.coalesce(_v(F.col("inp"), "$.fromModel", "boolean"), F.lit(False)) | F.coalesce(
        source.startswith(MODEL_PREFIX), F.lit(False)
    )
    kind = (
        F.when(from_model, F.lit("model"))
        .when(source == "derived", F.lit("derived"))
        .when(source == "temporal", F.lit("temporal"))
        .otherwise(F.lit("sensor"))
    )
    return inputs.select(
        "registry",
        "model_id",
        F.col("position").cast("int").alias("position"),
        _v(F.col("inp"), "$.name", "string").alias("input_name"),
        source.alias("source"),
        from_model.alias("from_model"),
        kind.alias("kind"),
    )


def registry_edges(registries: DataFrame) -> DataFrame:
    """Dependency edges from ``dependsOn`` and from ``fromModel`` inputs."""
    items = registry_items(registries).filter(F.col("item_type") == "MLModel")
    obj = "$.dependsOn.object"
    depends = F.coalesce(
        _v(F.col("item"), obj, "array<string>"),
        F.array(_v(F.col("item"), obj, "string")),
    )
    from_depends = items.select(
        "registry",
        F.col("item_id").alias("model_id"),
        F.explode(depends).alias("parent_id"),
        F.lit(True).alias("by_depends"),
        F.lit(False).alias("by_input"),
    ).filter(F.col("parent_id").isNotNull())
    inputs = items.select(
        "registry",
        F.col("item_id").alias("model_id"),
        F.explode(_v(F.col("item"), "$.inputs.value", "array<variant>")).alias("inp"),
    )
    from_inputs = inputs.filter(
        F.coalesce(_v(F.col("inp"), "$.fromModel", "boolean"), F.lit(False))
    ).select(
        "registry",
        "model_id",
        _v(F.col("inp"), "$.source", "string").alias("parent_id"),
        F.lit(False).alias("by_depends"),
        F.lit(True).alias("by_input"),
    ).filter(F.col("parent_id").isNotNull())
    edges = (
        from_depends.unionByName(from_inputs)
        .groupBy("registry", "model_id", "parent_id")
        .agg(F.max("by_depends").alias("d"), F.max("by_input").alias("i"))
    )
    known = items.select(
        "registry", F.col("item_id").alias("parent_id"), F.lit(True).alias("parent_known")
    ).distinct()
    return edges.join(known, ["registry", "parent_id"], "left").select(
        "registry",
        "model_id",
        "parent_id",
        F.coalesce("parent_known", F.lit(False)).alias("parent_known"),
        F.when(F.col("d") & F.col("i"), F.lit("both"))
        .when(F.col("d"), F.lit("dependsOn"))
        .otherwise(F.lit("input"))
        .alias("via"),
    )


def output_owners(registries: DataFrame) -> DataFrame:
    """Per registry and output name, the last model in ``@graph`` order declaring it."""
    models = registry_models(registries)
    return (
        models.select("registry", "model_id", "graph_pos", F.explode("outputs").alias("output_name"))
        .groupBy("registry", "output_name")
        .agg(F.max_by("model_id", "graph_pos").alias("model_id"))
    )


def registry_applications(registries: DataFrame) -> DataFrame:
    """Each application's required outputs and the model serving each, if any."""
    items = registry_items(registries).filter(F.col("item_type") == "MLApplication")
    required = items.select(
        "registry",
        F.col("item_id").alias("application_id"),
        F.explode(_v(F.col("item"), "$.requiredOutputs.value", "array<string>")).alias(
            "output_name"
        ),
    ).distinct()
    return required.join(output_owners(registries), ["registry", "output_name"], "left").select(
        "registry", "application_id", "output_name", "model_id"
    )
