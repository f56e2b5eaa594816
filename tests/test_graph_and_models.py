"""Graph iterations, clustering and models checked against brute force and held-out quality."""

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tripflow import jobs
from tripflow.functions.timeparts import minute_diff
from tripflow.plans import clustering, graph


def _edges(spark, source_dir):
    return [tuple(r) for r in graph.flow_edges(jobs.cleaned_trips(spark, source_dir)).collect()]


def test_pagerank_matches_dense_power_iteration(spark, small_dir):
    edges = _edges(spark, small_dir)
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, c in edges:
        w[ix[s], ix[d]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = np.where(out > 0, r / np.where(out > 0, out, 1), 0) @ w
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (flow + dangling / n)
    got = {row.location_id: row.rank for row in jobs.zone_flow_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    assert np.allclose([got[v] for v in nodes], r, atol=1e-9)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark, medium_dir):
    edges = _edges(spark, medium_dir)
    nodes = {e[0] for e in edges} | {e[1] for e in edges}
    between = {}
    for s, d, c in edges:
        if s != d:
            key = (min(s, d), max(s, d))
            between[key] = between.get(key, 0) + c
    parent = {v: v for v in nodes}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for (a, b), c in between.items():
        if c >= 50:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in nodes:
        members.setdefault(find(v), []).append(v)
    expected = {v: min(group) for group in members.values() for v in group}
    got = {r.location_id: r.component for r in jobs.zone_flow_components(spark, medium_dir).collect()}
    assert got == expected


def test_demand_clusters_are_a_kmeans_fixed_point(spark, medium_dir):
    got = {r.pu_location_id: r.cluster for r in jobs.zone_demand_clusters(spark, medium_dir).collect()}
    profiles = {r.pu_location_id: np.array(r.profile)
                for r in clustering.hourly_profiles(jobs.cleaned_trips(spark, medium_dir)).collect()}
    assert set(got) == set(profiles)
    k = 8
    assert set(got.values()) == set(range(k))
    centres = {c: np.mean([profiles[i] for i in profiles if got[i] == c], axis=0) for c in range(k)}
    for i, p in profiles.items():
        d = {c: float(((p - centres[c]) ** 2).sum()) for c in range(k)}
        assert d[got[i]] <= min(d.values()) + 1e-12


def _train(spark, source_dir):
    cleaned = jobs.cleaned_trips(spark, source_dir)
    return cleaned.filter(F.col("pick_up_datetime") < F.lit("2019-03-01").cast("timestamp_ntz"))


def test_fare_model_halves_the_mean_baseline(spark, medium_dir):
    scored = jobs.fare_amount_model(spark, medium_dir).cache()
    mean = _train(spark, medium_dir).agg(F.avg("total_amount")).first()[0]
    r = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("total_amount"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("total_amount"))).alias("base"),
    ).first()
    assert r.model <= 0.5 * r.base


def test_duration_model_beats_the_median_baseline(spark, medium_dir):
    scored = jobs.trip_duration_model(spark, medium_dir).cache()
    d = minute_diff("pick_up_datetime", "dropoff_datetime")
    median = _train(spark, medium_dir).select(d.alias("d")).filter("d BETWEEN 0 AND 240").agg(
        F.percentile("d", 0.5)
    ).first()[0]
    r = scored.agg(
        F.avg(F.abs(F.col("prediction") - F.col("duration_minutes"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("duration_minutes"))).alias("base"),
    ).first()
    assert r.model <= 0.7 * r.base


def test_tip_model_ranks_well(spark, medium_dir):
    scored = jobs.tip_given_model(spark, medium_dir).withColumn("label", F.col("tipped").cast("double"))
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(scored)
    assert auc >= 0.8
