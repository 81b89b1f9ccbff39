"""Scoring registry outputs over whole feature tables, with fallbacks.

Every feature row (one building and day) is scored by every model the
requested outputs need, each model once, in dependency order.  A model is
applied as one more column on the same frame, so a chain of models is one
projection pipeline over the table, with no join between models.

Inputs that are NULL in a row take a fallback: the last live value of the
same building on an earlier date (a window per building in date order),
else a domain default.  An input served by an unavailable model takes the
model's value from an earlier scored table (``history``) at the latest date
on or before the row's, else the default.  Every fallback is recorded per
row and model.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltaic.operators.daily import keep_powered
from voltaic.operators.features import FEATURE_TABLE_COLUMNS, feature_table
from voltaic.operators.models import FittedModel, RegistrySpec, apply_model, label_of_output, pred_col

# Domain default of each input name when neither a live nor a last-known
# value exists; any name not listed defaults to 0.
INPUT_DEFAULTS = {
    "Kitchen_occupancy": 0.3, "predicted_occupancy": 0.3,
    "avg_occupancy": 0.25, "occ_lag1": 0.25,
    "Lab_occupancy": 0.2, "Mailroom_occupancy": 0.2,
    "Kitchen_temperature": 22.0, "avg_temperature": 22.0, "temp_lag1": 22.0,
    "temp_rolling_3d": 22.0, "predicted_temperature": 22.0, "hvac_setpoint": 22.0,
    "predicted_hvac_setpoint": 22.0,
    "Kitchen_humidity": 45.0, "avg_humidity": 45.0, "predicted_humidity": 45.0,
    "Fridge_power": 50.0, "Desktop_power": 15.0, "Printer_power": 10.0,
    "WaterDispenser_power": 40.0, "total_power": 200.0,
    "predicted_energy": 1000.0, "power_lag1": 1000.0, "power_lag7": 1000.0,
    "power_rolling_3d": 1000.0, "power_rolling_7d": 1000.0,
    "predicted_co2": 500.0, "predicted_lighting": 0.5, "predicted_comfort_index": 0.7,
    "day_of_week": 2.0, "day_cos": 1.0,
}

SCORE_COLUMNS = [
    "registry", "building_id", "date", "output_name", "model_id", "value", "status", "fallbacks",
]
FALLBACK_INFO = "struct<input_name:string,position:int,fallback_type:string,value:double>"
SCORED_ENTRY = "struct<output_name:string,model_id:string,value:double,status:string,fallbacks:int>"
MODEL_INFOS = f"struct<model_id:string,infos:array<{FALLBACK_INFO}>>"
MODEL_STATUS = "struct<model_id:string,status:string,fallbacks:bigint>"


def typed_array(items: list[Column], element: str) -> Column:
    """``array(items)``, or an empty array of ``element`` when there are none."""
    return F.array(*items) if items else F.array().cast(f"array<{element}>")


def default_of(name: str) -> float:
    return float(INPUT_DEFAULTS.get(name, 0.0))


def fill_col(name: str) -> str:
    return "fill::" + name


def source_col(name: str) -> str:
    return "src::" + name


def fill_inputs(
    features: DataFrame, names: Iterable[str], columns: list[str] = FEATURE_TABLE_COLUMNS
) -> DataFrame:
    """Add, per input name, the filled value and its source.

    ``live`` is the row's own value; ``last-known`` the latest live value of
    the building on an earlier date (filled values never count); ``default``
    the domain default.  All names share one window (building, date order),
    so the table is sorted once.
    """
    w = (
        Window.partitionBy("building_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cols: dict[str, Column] = {}
    for name in names:
        if name in columns:
            raw = F.col(name).cast("double")
            last = F.last(raw, ignorenulls=True).over(w)
            cols[fill_col(name)] = F.coalesce(raw, last, F.lit(default_of(name)))
            cols[source_col(name)] = (
                F.when(raw.isNotNull(), F.lit("live"))
                .when(last.isNotNull(), F.lit("last-known"))
                .otherwise(F.lit("default"))
            )
        else:
            cols[fill_col(name)] = F.lit(default_of(name))
            cols[source_col(name)] = F.lit("default")
    return features.withColumns(cols)


def fallback_rows(
    filled: DataFrame, registry: str, names: list[str], columns: list[str] = FEATURE_TABLE_COLUMNS
) -> DataFrame:
    """One row per feature row and input name: raw value, used value, source."""
    entries = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("input_name"),
                    (F.col(n).cast("double") if n in columns else F.lit(None).cast("double")).alias("raw"),
                    F.col(fill_col(n)).alias("value"),
                    F.col(source_col(n)).alias("source"),
                )
                for n in names
            ]
        )
    )
    return filled.select(
        F.lit(registry).alias("registry"), "building_id", "date", entries.alias("e")
    ).select("registry", "building_id", "date", "e.input_name", "e.raw", "e.value", "e.source")


@dataclass
class ScorePlan:
    """Which models run for a request, and which of them are unavailable.

    ``outages`` names the first and last dates between which a model that
    otherwise runs is missing.  ``missing`` names a column that holds, per row,
    the one model that is missing there for good, without a history.
    """

    spec: RegistrySpec
    outputs: list[str]
    running: list[str]
    unavailable: set[str]
    outages: dict[str, list[tuple[dt.date, dt.date]]] = field(default_factory=dict)
    missing: str | None = None

    def is_out(self, model_id: str) -> Column | None:
        """Whether the model is missing on a row; None for one that never is."""
        if self.missing:
            return F.col(self.missing).eqNullSafe(F.lit(model_id))
        out = None
        for first, last in self.outages.get(model_id, []):
            within = F.col("date").between(F.lit(first), F.lit(last))
            out = within if out is None else out | within
        return out

    @property
    def available(self) -> list[str]:
        return [m for m in self.running if m not in self.unavailable]

    def input_names(self) -> list[str]:
        names: list[str] = []
        for m in self.available:
            for i in self.spec.models[m].inputs:
                if not i.from_model and i.name not in names:
                    names.append(i.name)
        return names

    def consumed_unavailable(self) -> list[str]:
        """Unavailable or unknown models whose value a running model consumes."""
        out: list[str] = []
        for m in self.available:
            for i in self.spec.models[m].inputs:
                if i.from_model and i.source not in self.available and i.source not in out:
                    out.append(i.source)
        return out


def plan_scoring(
    spec: RegistrySpec,
    outputs: Iterable[str] | None,
    trained: Iterable[str],
    unavailable: Iterable[str] = (),
) -> ScorePlan:
    """Owners of the requested outputs and the ancestors they need.

    Unknown outputs are ignored.  An unavailable model (named, or without a
    trained artifact) is listed as skipped and its own parents are not
    followed on its account.
    """
    if spec.cyclic:
        raise ValueError(f"registry {spec.registry} has a dependency cycle")
    if outputs is None:
        outputs = [o for m in sorted(spec.models.values(), key=lambda m: m.graph_pos) for o in m.outputs]
    outputs = [o for o in dict.fromkeys(outputs) if spec.owner(o) is not None]
    off = set(unavailable) | {m for m in spec.models if m not in set(trained)}
    run: set[str] = set()
    stack = [spec.owner(o) for o in outputs]
    while stack:
        m = stack.pop()
        if m in run or m not in spec.models:
            continue
        run.add(m)
        if m not in off:
            stack.extend(spec.parents.get(m, []))
    running = [m for m in spec.order if m in run]
    return ScorePlan(spec, outputs, running, off & run)


def with_history(frame: DataFrame, history: DataFrame | None, models: list[str]) -> DataFrame:
    """Add ``hist::<model>``: the model's value in ``history`` for the same
    building at the latest date on or before the row's.

    History rows are stacked under the frame rows and carried forward by one
    window per building in date order (history before frame rows on equal
    dates); no range join is needed.
    """
    if not models:
        return frame
    if history is None:
        return frame.withColumns({f"hist::{m}": F.lit(None).cast("double") for m in models})
    h = history.filter(F.col("model_id").isin(models) & F.col("value").isNotNull())
    h = h.groupBy("building_id", "date").agg(
        *[F.max(F.when(F.col("model_id") == m, F.col("value"))).alias(f"hv::{m}") for m in models]
    )
    stacked = frame.withColumn("__kind", F.lit(1)).unionByName(
        h.withColumn("__kind", F.lit(0)), allowMissingColumns=True
    )
    w = (
        Window.partitionBy("building_id")
        .orderBy("date", "__kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = stacked.withColumns(
        {f"hist::{m}": F.last(f"hv::{m}", ignorenulls=True).over(w) for m in models}
    )
    return carried.filter(F.col("__kind") == 1).drop("__kind", *[f"hv::{m}" for m in models])


def fb_col(model_id: str) -> str:
    return "fb::" + model_id


def used_col(model_id: str) -> str:
    return "used::" + model_id


def info_col(model_id: str) -> str:
    return "fbinfo::" + model_id


def score_filled(
    filled: DataFrame,
    plan: ScorePlan,
    pipelines: dict[str, FittedModel],
    predict: bool = True,
) -> DataFrame:
    """Run the plan's models on a frame that already holds filled inputs.

    Adds per running model its prediction, fallback count, the input values
    used (unscaled, declared order) and the list of fallbacks taken.  With
    ``predict=False`` only the bookkeeping is added (predictions stay NULL).

    A model with outages has no prediction on their dates; its consumers then
    take its last one of an earlier date, which the same frame holds, as models
    run in the order of their dependencies.
    """
    spec = plan.spec
    frame = filled
    avail = set(plan.available)
    for m in plan.running:
        model = spec.models[m]
        if m not in avail:
            frame = frame.withColumns(
                {
                    pred_col(m): F.lit(None).cast("double"),
                    fb_col(m): F.lit(0),
                    used_col(m): F.lit(None).cast("array<double>"),
                    info_col(m): F.lit(None).cast(f"array<{FALLBACK_INFO}>"),
                }
            )
            continue
        values, flags, infos = [], [], []
        for i in model.inputs:
            if i.from_model:
                if i.source in avail:
                    v = F.col(pred_col(i.source))
                    flag = F.lit(False)
                    kind = F.lit(None).cast("string")
                    if (out := plan.is_out(i.source)) is not None:
                        hist = F.col(f"hist::{i.source}")
                        v = F.when(out, F.coalesce(hist, F.lit(default_of(i.name)))).otherwise(v)
                        flag = out
                        kind = F.when(hist.isNotNull(), F.lit("last-known")).otherwise(F.lit("default"))
                else:
                    hist = F.col(f"hist::{i.source}")
                    v = F.coalesce(hist, F.lit(default_of(i.name)))
                    flag = F.lit(True)
                    kind = F.when(hist.isNotNull(), F.lit("last-known")).otherwise(F.lit("default"))
            else:  # a name without a column always takes its default
                v = F.col(fill_col(i.name))
                src = F.col(source_col(i.name))
                flag = src != "live"
                kind = F.when(flag, src)
            values.append(v.cast("double"))
            flags.append(flag)
            infos.append(
                F.when(
                    flag,
                    F.struct(
                        F.lit(i.name).alias("input_name"),
                        F.lit(i.position).alias("position"),
                        kind.alias("fallback_type"),
                        v.cast("double").alias("value"),
                    ),
                )
            )
        count = F.lit(0)
        for f in flags:
            count = count + F.when(f, 1).otherwise(0)
        frame = frame.withColumns(
            {
                fb_col(m): count,
                used_col(m): F.array(*values),
                info_col(m): F.array_compact(F.array(*infos)),
            }
        )
        if predict:
            frame = apply_model(frame, pipelines[m], values, pred_col(m))
        else:
            frame = frame.withColumn(pred_col(m), F.lit(None).cast("double"))
        if (out := plan.is_out(m)) is not None:
            frame = _without_outages(frame, m, out, carried=not plan.missing)
    return frame


def _without_outages(frame: DataFrame, m: str, out: Column, carried: bool) -> DataFrame:
    """Blank a model's columns where it is out; ``hist::<model>`` has its earlier predictions if they are ``carried``."""
    frame = frame.withColumns({c: F.when(~out, F.col(c)) for c in (pred_col(m), used_col(m), info_col(m))})
    earlier = Window.partitionBy("building_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(pred_col(m), ignorenulls=True).over(earlier) if carried else F.lit(None).cast("double")
    return frame.withColumns({fb_col(m): F.when(out, 0).otherwise(F.col(fb_col(m))), f"hist::{m}": before})


def _status(plan: ScorePlan, m: str) -> Column:
    if m in plan.unavailable:
        return F.lit("skipped")
    status = F.when(F.col(fb_col(m)) > 0, F.lit("degraded")).otherwise(F.lit("ok"))
    out = plan.is_out(m)
    return status if out is None else F.when(out, F.lit("skipped")).otherwise(status)


def scored_rows(frame: DataFrame, plan: ScorePlan, all_outputs: bool = False) -> DataFrame:
    """Long scored rows: one per row and output served by a running model.

    ``all_outputs`` keeps every output the running models own (the table that
    later runs use as history); otherwise only the requested outputs.
    """
    spec = plan.spec
    entries = []
    for m in plan.running:
        for o in spec.models[m].outputs:
            if spec.owner(o) != m or (not all_outputs and o not in plan.outputs):
                continue
            entries.append(
                F.struct(
                    F.lit(o).alias("output_name"),
                    F.lit(m).alias("model_id"),
                    F.col(pred_col(m)).alias("value"),
                    _status(plan, m).alias("status"),
                    F.col(fb_col(m)).cast("int").alias("fallbacks"),
                )
            )
    rows = frame.select(
        F.lit(spec.registry).alias("registry"),
        "building_id",
        "date",
        F.explode(typed_array(entries, SCORED_ENTRY)).alias("e"),
    )
    return rows.select(
        "registry", "building_id", "date", "e.output_name", "e.model_id", "e.value", "e.status", "e.fallbacks"
    )


def fallback_report(frame: DataFrame, plan: ScorePlan) -> DataFrame:
    """One row per row, model and input that used a fallback."""
    entries = F.explode(
        typed_array(
            [
                F.struct(F.lit(m).alias("model_id"), F.col(info_col(m)).alias("infos"))
                for m in plan.available
            ],
            MODEL_INFOS,
        )
    )
    per_model = frame.select(
        F.lit(plan.spec.registry).alias("registry"), "building_id", "date", entries.alias("e")
    )
    return per_model.select(
        "registry", "building_id", "date", "e.model_id", F.explode("e.infos").alias("i")
    ).select(
        "registry", "building_id", "date", "model_id",
        "i.input_name", "i.position", "i.fallback_type", "i.value",
    )


def fallback_summary(frame: DataFrame, plan: ScorePlan) -> DataFrame:
    """Scored rows and fallbacks per model and status (partial sums map-side)."""
    entries = F.explode(
        typed_array(
            [
                F.struct(
                    F.lit(m).alias("model_id"),
                    _status(plan, m).alias("status"),
                    F.col(fb_col(m)).cast("bigint").alias("fallbacks"),
                )
                for m in plan.running
            ],
            MODEL_STATUS,
        )
    )
    return (
        frame.select(entries.alias("e"))
        .groupBy("e.model_id", "e.status")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("e.fallbacks").alias("fallbacks"))
        .select(
            F.lit(plan.spec.registry).alias("registry"),
            "model_id",
            "status",
            "rows",
            F.col("fallbacks").cast("bigint").alias("fallbacks"),
        )
    )


def score(
    features: DataFrame,
    plan: ScorePlan,
    pipelines: dict[str, FittedModel],
    history: DataFrame | None = None,
    predict: bool = True,
) -> DataFrame:
    """Fill, look up history and run the plan: the wide scored frame."""
    filled = fill_inputs(features, plan.input_names())
    filled = with_history(filled, history, plan.consumed_unavailable())
    return score_filled(filled, plan, pipelines, predict=predict)


FEATURE_ROWS = 7  # earlier rows that lags and rolling means reach back


def live_features(live: DataFrame, daily: DataFrame, features: DataFrame, names: list[str]) -> DataFrame:
    """Filled inputs of ``live`` day rows that continue stored history.

    All live rows have one date.  Lags and rolling means come from the few
    latest earlier rows of ``daily``, last-known values from one row per building that
    sums up the earlier ``features``; no earlier row is computed again.
    """
    day = live.select("date").first()
    if day is None:
        return fill_inputs(feature_table(live), names)
    day = F.lit(day.date)
    latest = Window.partitionBy("building_id").orderBy(F.desc("date"))
    recent = daily.where(F.col("date") < day).join(live, "building_id", "left_semi").withColumn("n", F.row_number().over(latest))
    recent = recent.where(F.col("n") <= FEATURE_ROWS).drop("n")
    rows = feature_table(recent.unionByName(live)).where(F.col("date") == day)
    known = [n for n in names if n in FEATURE_TABLE_COLUMNS]
    past = features.where(F.col("date") < day).groupBy("building_id").agg(
        F.max("date").alias("date"), *[F.max(F.when(F.col(n).isNotNull(), F.struct("date", n)))[n].alias(n) for n in known]
    )
    both = rows.unionByName(past, allowMissingColumns=True)
    return fill_inputs(both, names).where(F.col("date") == day)


def output_measures(frame: DataFrame, plan: ScorePlan) -> DataFrame:
    """Error measures of every output of the plan over a scored frame's test rows, in one aggregate."""
    aggs, entries = [], []
    for n, output in enumerate(plan.outputs):
        m = plan.spec.owner(output)
        label = label_of_output(output)
        truth = F.col(label).cast("double") if label else F.lit(None).cast("double")
        value = F.when(F.col("is_test") & truth.isNotNull(), F.col(pred_col(m)))
        error, truth = value - truth, F.when(value.isNotNull(), truth)
        aggs.append(
            F.struct(
                F.lit(output).alias("output_name"),
                F.lit(m).alias("model_id"),
                F.count(value).alias("rows"),
                F.count_if(value.isNotNull() & (_status(plan, m) == "degraded")).alias("degraded"),
                F.avg(F.abs(error)).alias("mae"),
                (1 - F.try_divide(F.sum(error * error), F.nullif(F.count(truth) * F.var_pop(truth), F.lit(0.0)))).alias("r2"),
            ).alias(f"o{n}")
        )
        entries.append(F.col(f"o{n}"))
    return frame.agg(*aggs).select(F.lit(plan.spec.registry).alias("registry"), F.inline(F.array(*entries)))


def outage_impact(
    features: DataFrame, plan: ScorePlan, pipelines: dict[str, FittedModel], sensors: Iterable[str]
) -> DataFrame:
    """What losing one sensor input or one model does to every output of the plan.

    Every row is scored once as it is, then once per loss: a lost sensor is NULL
    in all rows, so that its default steps in; a lost model gives nothing and
    its consumers take their defaults.  The losses are rows of the same table,
    so both values stand side by side and only sums are shuffled.  A table
    without rows gives none.
    """
    losses = [("sensor", n) for n in sorted(set(sensors))] + [("model", m) for m in plan.spec.order]
    names = plan.input_names()
    before = lambda m: f"before::{m}"
    owners = list(dict.fromkeys(plan.spec.owner(o) for o in plan.outputs))
    intact = score_filled(with_history(fill_inputs(features, names), None, plan.consumed_unavailable()), plan, pipelines)
    carried = [F.struct(F.col(pred_col(m)).alias("value"), _status(plan, m).alias("status")).alias(before(m)) for m in owners]
    loss = F.explode(typed_array([F.struct(F.lit(k).alias("kind"), F.lit(n).alias("lost")) for k, n in losses], "struct<kind:string,lost:string>"))
    rows = intact.select(*[F.col(c) for n in names for c in (fill_col(n), source_col(n))], *carried, loss.alias("loss"))
    gone = lambda n: (F.col("loss.kind") == "sensor") & (F.col("loss.lost") == n)
    rows = rows.withColumns(
        {fill_col(n): F.when(gone(n), default_of(n)).otherwise(F.col(fill_col(n))) for n in names}
        | {source_col(n): F.when(gone(n), "default").otherwise(F.col(source_col(n))) for n in names}
        | {"missing": F.when(F.col("loss.kind") == "model", F.col("loss.lost"))}
    )
    without = replace(plan, outages={}, missing="missing")
    after = score_filled(with_history(rows, None, plan.consumed_unavailable()), without, pipelines)
    measures = []
    for n, output in enumerate(plan.outputs):
        m = plan.spec.owner(output)
        old, now = F.col(before(m)), F.col(pred_col(m))
        had = old["value"].isNotNull()
        measures.append(
            F.struct(
                F.lit(output).alias("output_name"),
                F.count(old["value"]).alias("rows"),
                F.count_if(had & now.isNull()).alias("lost_rows"),
                F.count_if(had & (old["status"] == "ok") & (_status(without, m) == "degraded")).alias("newly_degraded"),
                F.avg(F.abs(now - old["value"])).alias("mean_change"),
            ).alias(f"o{n}")
        )
    sums = after.groupBy("loss").agg(*measures)
    return sums.select(
        F.lit(plan.spec.registry).alias("registry"), "loss.kind", "loss.lost", F.inline(F.array(*[f"o{n}" for n in range(len(measures))]))
    )


def best_registries(measures: DataFrame) -> DataFrame:
    """Mark, per output, the registries whose mean error is smallest; NULL where there is nothing to compare."""
    rivals = Window.partitionBy("output_name")
    best = F.coalesce(F.col("mae") == F.min("mae").over(rivals), F.lit(False))
    return measures.select(
        "output_name", "registry", "model_id", "rows", "degraded", "mae", "r2",
        F.when(F.count("mae").over(rivals) >= 2, best).alias("best"),
    )


def rescorer(plan: ScorePlan, pipelines: dict[str, FittedModel]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A function that scores wide day rows from a date per building on.

    The days before ``since(building_id, since)`` give lags, rolling means and
    last-known values, but no model runs on them.
    """

    def rescore(days: DataFrame, since: DataFrame) -> DataFrame:
        filled = fill_inputs(feature_table(keep_powered(days)), plan.input_names())
        recent = filled.join(since, "building_id").where(F.col("date") >= F.col("since")).drop("since")
        return scored_rows(score_filled(with_history(recent, None, plan.consumed_unavailable()), plan, pipelines), plan)

    return rescore


def prediction_labels(scored: DataFrame) -> DataFrame:
    """Display text with unit for each scored value; first matching rule wins."""
    name, v = F.col("output_name"), F.col("value")
    label = (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(name.contains("occupancy"), F.format_string("%.1f%%", v * 100))
        .when(name.contains("energy"), F.format_string("%.1f W", v))
        .when(name.contains("temp") | name.contains("hvac"), F.format_string("%.1f °C", v))
        .when(name.contains("humidity"), F.format_string("%.1f%%", v))
        .when(name.contains("co2"), F.format_string("%.0f PPM", v))
        .when(
            name.contains("anomaly"),
            F.concat(
                F.when(v < 0.5, F.lit("NORMAL")).otherwise(F.lit("ANOMALY")),
                F.format_string(" (%.2f)", v),
            ),
        )
        .otherwise(F.format_string("%.3f", v))
    )
    return scored.select("registry", "building_id", "date", "output_name", "value", label.alias("label"))


def degradation_rows(
    healthy: DataFrame,
    cold: DataFrame,
    warm: DataFrame,
    plan: ScorePlan,
    cold_frame: DataFrame,
    warm_frame: DataFrame,
    watched_output: str = "predicted_energy",
) -> DataFrame:
    """Stack the three scenarios and compare each value with the healthy one.

    ``occupancy_fallback`` is the fallback the watched output's model took
    for inputs served by the unavailable models (NULL elsewhere).
    """
    spec = plan.spec
    owner = spec.owner(watched_output)
    off_inputs = [
        i.name for i in spec.models[owner].inputs if i.from_model and i.source in plan.unavailable
    ] if owner in plan.available else []

    def taken(frame: DataFrame, scenario: str) -> DataFrame:
        if not off_inputs:
            kind = F.lit(None).cast("string")
        else:
            hits = F.filter(F.col(info_col(owner)), lambda x: x["input_name"].isin(off_inputs))
            kind = F.get(hits, 0)["fallback_type"]
        return frame.select(
            "building_id", "date",
            F.lit(scenario).alias("scenario"),
            F.lit(watched_output).alias("output_name"),
            kind.alias("occupancy_fallback"),
        )

    keys = ["building_id", "date", "output_name"]
    stacked = (
        healthy.select(*keys, "value", "status", F.lit("healthy").alias("scenario"))
        .unionByName(cold.select(*keys, "value", "status", F.lit("cold").alias("scenario")))
        .unionByName(warm.select(*keys, "value", "status", F.lit("warm").alias("scenario")))
    )
    fallbacks = taken(cold_frame, "cold").unionByName(taken(warm_frame, "warm"))
    base = healthy.select(*keys, F.col("value").alias("healthy_value"))
    return (
        stacked.join(fallbacks, [*keys, "scenario"], "left")
        .join(base, keys, "left")
        .select(
            "building_id", "date", "scenario", "output_name", "value", "status",
            "occupancy_fallback",
            F.col("value").eqNullSafe(F.col("healthy_value")).alias("same_as_healthy"),
        )
    )
