"""Model chains declared in a registry: labels, training frames, the shared
train/test split, input scaling, forest training and metric write-back.

A registry is configuration: a few dozen model and input declarations, fixed
in size however many buildings report.  Its declarations are read once into
a :class:`RegistrySpec` on the driver so that MLlib stages can be built for
each model.  All data work -- counting complete rows, fitting, predicting,
evaluating -- runs as Spark jobs over the pooled feature table of every
building.
"""

from __future__ import annotations

import datetime as dt
import graphlib
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.operators.features import FEATURE_TABLE_COLUMNS

# Training label of a model, by the name of its first output.
OUTPUT_LABELS = {
    "predicted_occupancy": "avg_occupancy",
    "predicted_temperature": "Kitchen_temperature",
    "predicted_humidity": "avg_humidity",
    "predicted_energy": "total_power",
    "predicted_co2": "synthetic_co2",
    "predicted_lighting": "synthetic_lighting",
    "predicted_comfort_index": "synthetic_comfort_index",
    "anomaly_score": "synthetic_anomaly",
    "predicted_anomaly": "synthetic_anomaly",
    "hvac_setpoint": "synthetic_hvac_setpoint",
    "air_quality_index": "synthetic_air_quality",
}

MIN_TRAINING_ROWS = 20
FOREST_PARAMS = dict(numTrees=100, maxDepth=5, featureSubsetStrategy="all", seed=42,
                     subsamplingRate=1.0, bootstrap=True, maxMemoryInMB=1024)
TEST_SHARE = 0.2
SPLIT_SEED = 42
# Resolution of the hash-based split: shares are multiples of 1 / SPLIT_BUCKETS.
SPLIT_BUCKETS = 1_000_000


@dataclass
class InputSpec:
    position: int
    name: str
    source: str | None
    from_model: bool


@dataclass
class ModelSpec:
    model_id: str
    name: str | None
    graph_pos: int
    has_scaler: bool
    outputs: list[str]
    inputs: list[InputSpec] = field(default_factory=list)
    model_path: str | None = None


@dataclass
class RegistrySpec:
    """One registry's models, known-parent edges and a topological order."""

    registry: str
    models: dict[str, ModelSpec]
    parents: dict[str, list[str]]
    order: list[str]
    cyclic: bool

    def owner(self, output: str) -> str | None:
        """The last model in ``@graph`` order that declares ``output``."""
        owners = [m for m in self.models.values() if output in m.outputs]
        return max(owners, key=lambda m: m.graph_pos).model_id if owners else None

    def ancestors(self, model_id: str) -> set[str]:
        seen: set[str] = set()
        stack = list(self.parents.get(model_id, []))
        while stack:
            p = stack.pop()
            if p not in seen:
                seen.add(p)
                stack.extend(self.parents.get(p, []))
        return seen

    def closure(self, model_ids) -> set[str]:
        out = set(model_ids)
        for m in list(model_ids):
            out |= self.ancestors(m)
        return out

    def input_names(self) -> list[str]:
        """Distinct non-model input names, in first-declared order."""
        seen: list[str] = []
        for mid in sorted(self.models, key=lambda k: self.models[k].graph_pos):
            for i in self.models[mid].inputs:
                if not i.from_model and i.name not in seen:
                    seen.append(i.name)
        return seen


def load_specs(models: DataFrame, inputs: DataFrame, edges: DataFrame) -> dict[str, RegistrySpec]:
    """Read registry catalogs (small, fixed-size configuration) into specs."""
    specs: dict[str, RegistrySpec] = {}
    model_rows = models.collect()
    input_rows = inputs.collect()
    edge_rows = edges.filter(F.col("parent_known")).collect()
    by_reg: dict[str, dict[str, ModelSpec]] = {}
    for r in model_rows:
        by_reg.setdefault(r.registry, {})[r.model_id] = ModelSpec(
            r.model_id, r.name, r.graph_pos, bool(r.has_scaler), list(r.outputs or []),
            model_path=r.model_path,
        )
    for r in sorted(input_rows, key=lambda r: r.position):
        m = by_reg.get(r.registry, {}).get(r.model_id)
        if m is not None:
            m.inputs.append(InputSpec(r.position, r.input_name, r.source, bool(r.from_model)))
    for reg, ms in by_reg.items():
        parents: dict[str, list[str]] = {m: [] for m in ms}
        for e in edge_rows:
            if e.registry == reg and e.model_id in ms:
                parents[e.model_id].append(e.parent_id)
        sorter = graphlib.TopologicalSorter(
            {m: sorted(ps) for m, ps in sorted(parents.items(), key=lambda kv: ms[kv[0]].graph_pos)}
        )
        try:
            order = list(sorter.static_order())
            cyclic = False
        except graphlib.CycleError:
            order = sorted(ms, key=lambda k: ms[k].graph_pos)
            cyclic = True
        specs[reg] = RegistrySpec(reg, ms, parents, order, cyclic)
    return specs


def label_of(model: ModelSpec, columns: list[str] = FEATURE_TABLE_COLUMNS) -> str | None:
    """Label column of a model: that of its first output."""
    return label_of_output(model.outputs[0], columns) if model.outputs else None


def label_of_output(out: str, columns: list[str] = FEATURE_TABLE_COLUMNS) -> str | None:
    """The column that holds what an output predicts."""
    if out in OUTPUT_LABELS:
        return OUTPUT_LABELS[out]
    if out in columns:
        return out
    synthetic = "synthetic_" + out.removeprefix("predicted_")
    return synthetic if synthetic in columns else None


def feature_inputs(model: ModelSpec, columns: list[str] = FEATURE_TABLE_COLUMNS) -> list[str]:
    """A model's inputs that are feature-table columns (not model-sourced)."""
    return [i.name for i in model.inputs if not i.from_model and i.name in columns]


@dataclass
class FrameStatus:
    """A model's label, the columns its training rows need, and its status.

    ``inputs`` are the feature-table columns a prediction needs (its own and
    its trainable ancestors' inputs); ``required`` adds the label.
    """

    registry: str
    model_id: str
    label: str | None
    required: list[str]
    rows: int
    status: str
    inputs: list[str] = field(default_factory=list)


def complete(cols: list[str]) -> Column:
    """True where every column in ``cols`` is non-NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def training_frames(
    features: DataFrame, specs: dict[str, RegistrySpec]
) -> dict[tuple[str, str], FrameStatus]:
    """Label, complete-row count and status of every model of every registry.

    A model's complete rows need its label, its feature-table inputs and the
    feature-table inputs of every trainable ancestor, so statuses are decided
    in dependency order.  Each pass counts all models whose ancestors are
    decided with one aggregate over the feature table.  Models in a dependency
    cycle, or behind one, can not be trained; their status is ``cycle``.
    """
    result: dict[tuple[str, str], FrameStatus] = {}
    pending = {(reg, mid) for reg, s in specs.items() for mid in s.models}
    looped = {(reg, mid) for reg, mid in pending if mid in specs[reg].ancestors(mid)}
    looped |= {(reg, mid) for reg, mid in pending if any((reg, a) in looped for a in specs[reg].ancestors(mid))}
    while pending:
        ready = []
        for reg, mid in sorted(pending):
            spec = specs[reg]
            if all((reg, a) in result or (reg, a) in looped for a in spec.ancestors(mid)):
                ready.append((reg, mid))
        plans = []
        for reg, mid in ready:
            spec = specs[reg]
            model = spec.models[mid]
            label = label_of(model)
            needs: list[str] = []
            for c in feature_inputs(model):
                if c not in needs:
                    needs.append(c)
            for a in spec.ancestors(mid) - {mid}:
                st = result.get((reg, a))
                if st is not None and st.status == "trainable":
                    for c in feature_inputs(spec.models[a]):
                        if c not in needs:
                            needs.append(c)
            req = ([label] if label else []) + [c for c in needs if c != label]
            plans.append((reg, mid, label, req, needs))
        counts = features.agg(
            *[F.count_if(complete(p[3])).alias(f"c{i}") for i, p in enumerate(plans)]
        ).first()
        for i, (reg, mid, label, req, needs) in enumerate(plans):
            rows = int(counts[f"c{i}"]) if label else 0
            status = (
                "no_label" if label is None
                else "cycle" if (reg, mid) in looped
                else "too_few" if rows < MIN_TRAINING_ROWS
                else "trainable"
            )
            result[(reg, mid)] = FrameStatus(reg, mid, label, req, rows, status, needs)
            pending.discard((reg, mid))
    return result


def frame_table(spark, frames: dict[tuple[str, str], FrameStatus]) -> DataFrame:
    rows = [(f.registry, f.model_id, f.label, f.rows, f.status) for f in frames.values()]
    return spark.createDataFrame(
        rows, "registry string, model_id string, label string, rows bigint, status string"
    )


def with_split(
    features: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``: a shuffled, reproducible test-row flag.

    The flag hashes (building, date) with the seed, so it does not depend on
    row order, partitioning or the model, and every model shares it.
    """
    bucket = F.pmod(F.xxhash64("building_id", "date", F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return features.withColumn("is_test", bucket < F.lit(int(round(test_share * SPLIT_BUCKETS))))


# ---------------------------------------------------------------- model stages

IN_PREFIX = "__in"
X_PREFIX = "__x"
PRED_COL = "__pred"


def pred_col(model_id: str) -> str:
    """Column holding a model's prediction in a scoring or training frame."""
    return "pred::" + model_id


def _scale_statement(n: int, means: list[float], stds: list[float] | None) -> str:
    terms = []
    for i in range(n):
        if stds is None:
            terms.append(f"`{IN_PREFIX}{i}` AS `{X_PREFIX}{i}`")
        else:
            s = stds[i] if stds[i] not in (0.0, None) else 1.0
            terms.append(f"(`{IN_PREFIX}{i}` - ({means[i]!r})) / ({s!r}) AS `{X_PREFIX}{i}`")
    return "SELECT *, " + ", ".join(terms) + " FROM __THIS__"


def input_columns(
    spec: RegistrySpec,
    model: ModelSpec,
    available: set[str],
    columns: list[str] = FEATURE_TABLE_COLUMNS,
) -> list[Column]:
    """Training-time input values in declared order.

    Feature-table inputs are read with 0 for NULL (rows that are not complete
    get a NULL prediction afterwards); a model input is the upstream
    prediction, 0 when that model is not trained; unknown names are 0.
    """
    cols = []
    for i in model.inputs:
        if i.from_model:
            src = i.source if i.source in spec.models else None
            if src is not None and src in available:
                cols.append(F.coalesce(F.col(pred_col(src)), F.lit(0.0)))
            else:
                cols.append(F.lit(0.0))
        elif i.name in columns:
            cols.append(F.coalesce(F.col(i.name).cast("double"), F.lit(0.0)))
        else:
            cols.append(F.lit(0.0))
    return cols


@dataclass
class FittedModel:
    """A saved model pipeline and its scaling, ready to score rows.

    Scoring builds the forest's feature vector directly from the scaled
    input expressions and runs only the forest stage, so a chain of models
    adds one plan node per model.
    """

    pipeline: PipelineModel
    means: list[float] | None
    stds: list[float] | None

    @property
    def forest(self):
        return self.pipeline.stages[-1]

    def scaled(self, inputs: list[Column]) -> list[Column]:
        """The inputs as the trees see them: ``(x - mean) / std`` (std 0 as 1)."""
        if self.means is None or self.stds is None:
            return list(inputs)
        return [
            (c - F.lit(m)) / F.lit(s if s else 1.0)
            for c, m, s in zip(inputs, self.means, self.stds)
        ]


def apply_model(df: DataFrame, model: FittedModel, inputs: list[Column], out: str) -> DataFrame:
    """Run a fitted model on ``inputs`` and put its prediction in ``out``."""
    vector = array_to_vector(F.array(*model.scaled(inputs)))
    scored = model.forest.transform(df.withColumn("__features", vector))
    return scored.withColumnRenamed(PRED_COL, out).drop("__features")


def fit_model(train: DataFrame, n_inputs: int, scaled: bool, label: str):
    """Fit scaler and forest on training rows holding ``__in0..`` and ``label``.

    Returns the pipeline (scaling, assembly, forest) and the per-input mean
    and population standard deviation (None when the model is unscaled).
    """
    means: list[float] = [0.0] * n_inputs
    stds: list[float] | None = None
    if scaled:
        aggs = []
        for i in range(n_inputs):
            aggs += [F.avg(f"{IN_PREFIX}{i}"), F.stddev_pop(f"{IN_PREFIX}{i}")]
        row = train.agg(*aggs).first()
        means = [float(row[2 * i] or 0.0) for i in range(n_inputs)]
        stds = [float(row[2 * i + 1] or 0.0) for i in range(n_inputs)]
    scaler = SQLTransformer(statement=_scale_statement(n_inputs, means, stds))
    assembler = VectorAssembler(
        inputCols=[f"{X_PREFIX}{i}" for i in range(n_inputs)], outputCol="__features"
    )
    rf = RandomForestRegressor(
        featuresCol="__features", labelCol=label, predictionCol=PRED_COL, **FOREST_PARAMS
    )
    prepared = assembler.transform(scaler.transform(train))
    forest = rf.fit(prepared)
    return PipelineModel([scaler, assembler, forest]), means, stds


def model_dir_name(model_id: str) -> str:
    """A file-system-safe folder name for a model id (URNs hold colons)."""
    return re.sub(r"[^A-Za-z0-9_.-]", "_", model_id)


def levels(spec: RegistrySpec, model_ids) -> list[list[str]]:
    """Models grouped by longest parent path, each group in topological order."""
    depth: dict[str, int] = {}
    for mid in spec.order:
        ps = [p for p in spec.parents.get(mid, []) if p in depth]
        depth[mid] = 1 + max((depth[p] for p in ps), default=-1)
    chosen = [m for m in spec.order if m in set(model_ids)]
    out: dict[int, list[str]] = {}
    for m in chosen:
        out.setdefault(depth[m], []).append(m)
    return [out[k] for k in sorted(out)]


@dataclass
class TrainedModel:
    registry: str
    model_id: str
    status: str
    training_samples: int
    r2: float | None
    mae: float | None
    path: str | None
    token: str | None = None
    means: list[float] | None = None
    stds: list[float] | None = None


# Fitted models held by this driver process, by saved path and training
# run; a saved model is loaded once per run instead of once per job.
_MODELS: dict[tuple[str, str], FittedModel] = {}


def load_model(path: str, token: str | None, means=None, stds=None) -> FittedModel:
    """The model saved at ``path`` by training run ``token``."""
    key = (path, token or "")
    if key not in _MODELS:
        _MODELS[key] = FittedModel(
            PipelineModel.load(path),
            list(means) if means is not None else None,
            list(stds) if stds is not None else None,
        )
    return _MODELS[key]


def train_stack(
    frame: DataFrame,
    spec: RegistrySpec,
    frames: dict[tuple[str, str], FrameStatus],
    model_root: str,
    stage_root: str,
) -> list[TrainedModel]:
    """Train every trainable model of one registry, in dependency order.

    ``frame`` is the feature table with ``is_test``.  Each model's inputs are
    its declared columns (0 where NULL), upstream predictions (0 when the
    upstream model is untrained) and 0 for unknown names; it trains on its
    complete training rows and is evaluated on its complete test rows.  The
    pipeline (scaling, assembly, forest) is saved under ``model_root``.

    Models of one dependency level do not feed each other, so their forests
    are fitted as concurrent Spark jobs.  After each level the frame with the
    new prediction columns is written below ``stage_root`` and read back, so
    later levels start from stored predictions instead of re-running
    upstream forests, and the level's test metrics come from one aggregate.
    """
    if spec.cyclic:
        raise ValueError(f"registry {spec.registry} has a dependency cycle")
    spark = frame.sparkSession
    token = uuid.uuid4().hex
    results: list[TrainedModel] = []
    available: set[str] = set()
    for depth, level in enumerate(levels(spec, spec.models)):
        todo = []
        for mid in level:
            st = frames[(spec.registry, mid)]
            if st.status != "trainable":
                results.append(TrainedModel(spec.registry, mid, "skipped", st.rows, None, None, None))
                continue
            inputs = input_columns(spec, spec.models[mid], available)
            todo.append((mid, st, inputs, complete(st.required)))
        if not todo:
            continue

        def fit_one(item):
            mid, st, inputs, ok = item
            train = frame.filter(ok & ~F.col("is_test")).select(
                *[c.alias(f"{IN_PREFIX}{i}") for i, c in enumerate(inputs)],
                F.col(st.label).cast("double").alias(st.label),
            )
            pipeline, means, stds = fit_model(
                train, len(inputs), spec.models[mid].has_scaler, st.label
            )
            path = f"{model_root}/{model_dir_name(mid)}"
            pipeline.write().overwrite().save(path)
            fitted_model = FittedModel(pipeline, means if stds is not None else None, stds)
            _MODELS[(path, token)] = fitted_model
            return fitted_model, path

        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            fitted = list(pool.map(fit_one, todo))
        for (mid, st, inputs, ok), (model, _) in zip(todo, fitted):
            out = pred_col(mid)
            frame = apply_model(frame, model, inputs, out)
            # A prediction exists where the model's inputs (and its trained
            # ancestors' inputs) are present; its own label is not needed.
            frame = frame.withColumn(out, F.when(complete(st.inputs), F.col(out)))
        staged = f"{stage_root}/level{depth}"
        frame.write.mode("overwrite").parquet(staged)
        frame = spark.read.parquet(staged)
        metrics = level_metrics(frame, [(pred_col(mid), st.label, ok) for mid, st, _, ok in todo])
        for (mid, st, _, _), (model, path), (r2, mae) in zip(todo, fitted, metrics):
            results.append(
                TrainedModel(
                    spec.registry, mid, "trained", st.rows, r2, mae, path, token,
                    model.means, model.stds,
                )
            )
            available.add(mid)
    return results


def backtest(
    features: DataFrame, spec: RegistrySpec, month: dt.date, model_root: str, stage_root: str
) -> list[tuple]:
    """Train a registry on all rows before ``month`` and measure every model on that month.

    Returns ``(registry, month, model_id, status, training_samples, test_rows,
    r2, mae)`` per model.  Later rows play no part.
    """
    within = F.trunc("date", "month") == F.lit(month)
    past = features.where(F.col("date") < F.lit(month))
    frames = training_frames(past, {spec.registry: spec})
    frame = past.unionByName(features.where(within)).withColumn("is_test", within)
    trained = train_stack(frame, spec, frames, model_root, stage_root)
    statuses = [frames[(spec.registry, t.model_id)] for t in trained]
    aggs = []
    for i, st in enumerate(statuses):
        ok = complete(st.required)
        label = F.when(ok, F.col(st.label).cast("double")) if st.label else F.lit(None).cast("double")
        aggs += [F.count_if(ok & F.lit(st.label is not None)).alias(f"n{i}"), F.var_pop(label).alias(f"v{i}")]
    tested = features.where(within).agg(*aggs).first()
    return [
        (
            spec.registry, month, t.model_id, st.status, st.rows, tested[f"n{i}"],
            t.r2 if tested[f"v{i}"] else None, t.mae if tested[f"n{i}"] else None,
        )
        for i, (t, st) in enumerate(zip(trained, statuses))
    ]


def level_metrics(frame: DataFrame, models: list[tuple[str, str, Column]]) -> list[tuple]:
    """Test R² and MAE of several (prediction, label, complete) triples in one pass."""
    aggs = []
    for i, (pred, label, ok) in enumerate(models):
        on_test = ok & F.col("is_test")
        y = F.when(on_test, F.col(label).cast("double"))
        err = F.when(on_test, F.col(label) - F.col(pred))
        aggs += [
            F.sum(err * err).alias(f"res{i}"),
            (F.count(y) * F.var_pop(y)).alias(f"tot{i}"),
            F.avg(F.abs(err)).alias(f"mae{i}"),
        ]
    row = frame.agg(*aggs).first()
    out = []
    for i in range(len(models)):
        res, tot, mae = row[f"res{i}"], row[f"tot{i}"], row[f"mae{i}"]
        if res is None:
            out.append((None, None))
            continue
        r2 = 1.0 - res / tot if tot else (1.0 if res == 0 else 0.0)
        out.append((float(r2), float(mae)))
    return out


def trained_table(spark, trained: list[TrainedModel]) -> DataFrame:
    rows = [
        (t.registry, t.model_id, t.status, t.training_samples, t.r2, t.mae, t.path, t.token,
         t.means, t.stds)
        for t in trained
    ]
    return spark.createDataFrame(
        rows,
        "registry string, model_id string, status string, training_samples bigint, "
        "r2 double, mae double, path string, token string, means array<double>, "
        "stds array<double>",
    )


def record_metrics(registries: DataFrame, trained: DataFrame, models: DataFrame) -> DataFrame:
    """Registry documents with metrics of trained models upserted.

    Each ``@graph`` item is edited as a ``map<string, variant>``: a trained
    model's ``metrics`` key is replaced, every other key and item is kept as
    it was.  Items are put back in their original order per registry; one
    registry is one small document, so the regrouping is bounded.
    """
    ok = trained.filter(F.col("status") == "trained").select(
        "registry",
        F.col("model_id").alias("item_id"),
        F.round("r2", 3).alias("new_r2"),
        F.round("mae", 3).alias("new_mae"),
        F.col("training_samples").alias("new_samples"),
    )
    doc = F.from_json("document", "map<string,variant>")
    items = registries.select(
        "registry",
        doc.alias("doc"),
        F.posexplode(
            F.try_variant_get(F.parse_json("document"), "$['@graph']", "array<variant>")
        ).alias("pos", "item"),
    ).withColumn("item_id", F.try_variant_get("item", "$.id", "string"))
    joined = items.join(ok, ["registry", "item_id"], "left")
    metrics = F.parse_json(
        F.to_json(
            F.struct(
                F.lit("Property").alias("type"),
                F.struct(
                    F.col("new_r2").alias("r2_score"),
                    F.col("new_mae").alias("mae"),
                    F.col("new_samples").alias("trainingSamples"),
                ).alias("value"),
            )
        )
    )
    as_map = F.try_variant_get("item", "$", "map<string,variant>")
    edited = F.when(
        F.col("new_samples").isNotNull(),
        F.to_json(
            F.map_concat(
                F.map_filter(as_map, lambda k, v: k != "metrics"),
                F.create_map(F.lit("metrics"), metrics),
            )
        ),
    ).otherwise(F.to_json("item"))
    regrouped = joined.groupBy("registry").agg(
        F.first("doc").alias("doc"),
        F.array_sort(F.collect_list(F.struct("pos", edited.alias("text")))).alias("items"),
    )
    graph = F.parse_json(
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["text"]), ","), F.lit("]"))
    )
    new_doc = F.to_json(
        F.map_concat(
            F.map_filter("doc", lambda k, v: k != "@graph"),
            F.create_map(F.lit("@graph"), graph),
        )
    )
    documents = regrouped.select("registry", new_doc.alias("document"))
    latest = ok.select("registry", F.col("item_id").alias("model_id"), "new_r2", "new_mae", "new_samples")
    return (
        models.select("registry", "model_id", "r2_score", "mae", "training_samples")
        .join(latest, ["registry", "model_id"], "left")
        .join(documents, "registry", "left")
        .select(
            "registry",
            "model_id",
            F.coalesce("new_r2", "r2_score").alias("r2_score"),
            F.coalesce("new_mae", "mae").alias("mae"),
            F.coalesce("new_samples", "training_samples").cast("bigint").alias("training_samples"),
            "document",
        )
    )
