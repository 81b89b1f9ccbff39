"""Registry catalog jobs against a plain-Python reading of the documents."""

from __future__ import annotations

import graphlib
import json
import os

import pytest

from voltaic.operators.features import FEATURE_TABLE_COLUMNS
from voltaic.plans import jobs

MODEL = "urn:ngsi-ld:MLModel:"


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    rows = spark.read.parquet(f"{sf}/model_registry.parquet").collect()
    return sf, {r.registry: json.loads(r.document)["@graph"] for r in rows}


def models_of(graph):
    return [(pos, item) for pos, item in enumerate(graph) if item.get("type") == "MLModel"]


def parents_of(item):
    dep = (item.get("dependsOn") or {}).get("object")
    ps = set([dep] if isinstance(dep, str) else (dep or []))
    ps |= {i["source"] for i in item["inputs"]["value"] if i.get("fromModel")}
    return ps


def test_models_inputs_edges(spark, docs):
    sf, graphs = docs
    got = {(r.registry, r.model_id): r for r in jobs.registry_models(spark, sf).collect()}
    inputs = {(r.registry, r.model_id, r.position): r for r in jobs.registry_inputs(spark, sf).collect()}
    edges = {(r.registry, r.model_id, r.parent_id): r for r in jobs.registry_edges(spark, sf).collect()}
    want_edges = {}
    for reg, graph in graphs.items():
        ids = {item["id"] for _, item in models_of(graph)}
        for _, item in models_of(graph):
            r = got[(reg, item["id"])]
            assert r.outputs == [o["name"] for o in item["outputs"]["value"]]
            assert r.has_scaler == ("scalerPath" in item)
            metrics = (item.get("metrics") or {}).get("value") or {}
            assert r.r2_score == metrics.get("r2_score") and r.training_samples == metrics.get("trainingSamples")
            for pos, i in enumerate(item["inputs"]["value"]):
                row = inputs[(reg, item["id"], pos)]
                from_model = bool(i.get("fromModel")) or i["source"].startswith(MODEL)
                assert (row.input_name, row.source, row.from_model) == (i["name"], i["source"], from_model)
            for p in parents_of(item):
                want_edges[(reg, item["id"], p)] = p in ids
        assert sum(1 for k in got if k[0] == reg) == len(models_of(graph))
    assert {k: v.parent_known for k, v in edges.items()} == want_edges


def test_applications_and_required_models(spark, docs):
    sf, graphs = docs
    apps = {(r.registry, r.application_id, r.output_name): r.model_id
            for r in jobs.registry_applications(spark, sf).collect()}
    required = {(r.registry, r.application_id, r.model_id): r.depth
                for r in jobs.required_models(spark, sf).collect()}
    want_apps, want_required = {}, {}
    for reg, graph in graphs.items():
        models = dict((item["id"], (pos, item)) for pos, item in models_of(graph))
        parents = {m: {p for p in parents_of(item) if p in models} for m, (_, item) in models.items()}
        try:
            list(graphlib.TopologicalSorter(parents).static_order())
            cyclic = False
        except graphlib.CycleError:
            cyclic = True

        def owner(out):
            owners = [(pos, m) for m, (pos, item) in models.items()
                      if out in [o["name"] for o in item["outputs"]["value"]]]
            return max(owners)[1] if owners else None

        def depth(m):
            return 1 + max((depth(p) for p in parents[m]), default=-1)

        def closure(m):
            out = {m}
            for p in parents[m]:
                out |= closure(p)
            return out

        for item in graph:
            if item.get("type") != "MLApplication":
                continue
            for out in item["requiredOutputs"]["value"]:
                want_apps[(reg, item["id"], out)] = owner(out)
                if owner(out) and not cyclic:
                    for m in closure(owner(out)):
                        want_required[(reg, item["id"], m)] = depth(m)
    assert apps == want_apps
    assert required == want_required


def test_validation_faults(spark, docs):
    sf, graphs = docs
    got = {(r.registry, r.model_id, r.issue, r.detail) for r in jobs.registry_validation(spark, sf).collect()}
    want = set()
    for reg, graph in graphs.items():
        models = {item["id"]: item for _, item in models_of(graph)}
        parents = {m: {p for p in parents_of(item) if p in models} for m, item in models.items()}
        for m, item in models.items():
            for p in parents_of(item):
                if p not in models:
                    want.add((reg, m, "unknown_parent", p))
            for i in item["inputs"]["value"]:
                from_model = bool(i.get("fromModel")) or i["source"].startswith(MODEL)
                if not from_model and i["name"] not in FEATURE_TABLE_COLUMNS:
                    want.add((reg, m, "unknown_input", i["name"]))
            seen, stack = set(), list(parents[m])
            while stack:
                x = stack.pop()
                if x not in seen:
                    seen.add(x)
                    stack.extend(parents[x])
            if m in seen:
                want.add((reg, m, "cycle", None))
    assert got == want
