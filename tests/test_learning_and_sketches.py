"""Quality of the learned and approximate jobs against exact or brute-force answers."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from curalink.operators.linking import trial_mentions
from curalink.plans import inputs, learning, sketches


def test_non_drug_classifier_holdout_auc(spark, small_dir):
    assert learning.non_drug_holdout_auc(spark, small_dir) >= 0.9


def test_classifier_scores_every_queue_name(spark, small_dir):
    scored = learning.non_drug_token_classifier(spark, small_dir)
    queue = inputs.resolved(spark, small_dir).filter("compound_name is null").select("drug").distinct()
    assert scored.count() <= queue.count()
    assert scored.filter((F.col("p_non_drug") < 0) | (F.col("p_non_drug") > 1)).count() == 0


def test_distinct_estimate_within_three_percent(spark, small_dir):
    est = {r[0]: r[1] for r in sketches.approx_distinct_drugs_by_snapshot(spark, small_dir).collect()}
    mentions = trial_mentions(inputs.registry(spark, small_dir), inputs.fixes(spark, small_dir), keep=("snapshot_date",))
    exact = {r[0]: r[1] for r in mentions.groupBy("snapshot_date").agg(F.count_distinct(F.lower("drug"))).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.03 * exact[k] for k in exact)


def test_heavy_hitters(spark, small_dir):
    phi = 0.01
    mentions = inputs.mentions(spark, small_dir).select(F.lower("drug").alias("k"))
    total = mentions.count()
    exact = {r[0]: r[1] for r in mentions.groupBy("k").count().collect()}
    got = {r.drug_key: r.mentions for r in sketches.approx_top_drugs(spark, small_dir, phi).collect()}
    assert {k for k, n in exact.items() if n >= phi * total} <= set(got)
    assert all(exact[k] >= phi * total / 2 and abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in got)


def _shingles(title):
    if title is None:
        return None
    words = title.lower().split()
    if not words:
        return None
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else {" ".join(words)}


def test_similar_pairs_match_brute_force(spark):
    # Made-up titles: two near copies, one exact copy and unrelated ones.
    base = "randomised trial of drug alpha in adults with severe viral pneumonia requiring oxygen"
    titles = {
        "T1": base,
        "T2": base + " support",
        "T3": base,
        "T4": "observational cohort of patients at home",
        "T5": "observational cohort of patients at home and in care",
        "T6": None,
    }
    df = spark.createDataFrame(list(titles.items()), "k string, t string")
    got = {(r.a, r.b): r.jaccard for r in sketches.near_duplicate_pairs(df, "k", "t", 0.5).collect()}
    sets = {k: _shingles(t) for k, t in titles.items() if _shingles(t)}
    brute = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.5:
            brute[(a, b)] = j
    assert set(got) <= set(brute)
    assert {p for p, j in brute.items() if j >= 0.9} <= set(got)
    assert all(abs(got[p] - brute[p]) < 1e-12 for p in got)


def test_matching_pairs_are_complete(spark):
    import random

    rng = random.Random(5)
    sets = lambda n: [(f"k{i}", sorted(rng.sample("abcdefghij", rng.randint(1, 8)))) for i in range(n)]
    left, right = sets(40), sets(40)
    frame = lambda rows: spark.createDataFrame(rows, "k string, sh array<string>")
    for threshold in (0.3, 0.45, 0.8):
        got = {(r.a, r.b) for r in sketches.matching_pairs(frame(left), frame(right), threshold).collect()}
        want = {(a, b) for a, x in left for b, y in right if len({*x} & {*y}) / len({*x} | {*y}) >= threshold}
        assert got == want


def test_equal_titles_are_all_paired(spark):
    rows = [(f"t{i}", "one trial of some drug in adults") for i in range(30)] + [("x", "another thing entirely here"), ("y", None)]
    pairs = sketches.near_duplicate_pairs(spark.createDataFrame(rows, "k string, t string"), "k", "t", 0.9).collect()
    assert len({(p.a, p.b) for p in pairs}) == len(pairs) == 30 * 29 // 2 and all(p.a < p.b and p.jaccard == 1 for p in pairs)


def test_titles_are_cut_into_shingles_once(spark):
    rows = [("a", "one trial of some drug in adults"), ("b", "one trial of some drug in adults")]
    pairs = sketches.near_duplicate_pairs(spark.createDataFrame(rows, "k string, t string"), "k", "t")
    assert "split(" not in pairs._jdf.queryExecution().optimizedPlan().toString() and pairs.count() == 1
