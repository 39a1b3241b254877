"""Release attacks and sketch-based estimates against brute-force pandas versions."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quasimask.operators import risk as R
from quasimask.operators.inference import inference_risk, linkage_risk
from quasimask.plans import local as L
from tests.conftest import data_dir


def odd_records(spark):
    return spark.read.parquet(os.path.join(data_dir(), "odd", "case_records.parquet"))


def test_linkage_risk_matches_row_by_row_linking(spark):
    recs = odd_records(spark)
    pairs = ((2, 2), (4, 3), (8, 2))
    rels = L.local_releases(recs, pairs)
    got = {(r.k, r.l): r for r in linkage_risk([(r.k, r.l, r.recoding.mapping) for r in rels]).collect()}

    # Every record's original tuple, then its released tuple in each release.
    originals = [(r.location, r.birth_date) for r in L.prepare(recs).select("location", "birth_date").collect()]
    maps = []
    for rel in rels:
        m = rel.recoding.mapping.select("o0", "o1", "q0", "q1").collect()
        maps.append({(x.o0, x.o1): (x.q0, x.q1) for x in m})
    signatures = [tuple(mp[o] for mp in maps) for o in originals]
    linked = Counter(signatures)
    n = len(originals)
    for i, rel in enumerate(rels):
        row = got[(rel.k, rel.l)]
        below = sum(1 for s in signatures if linked[s] < rel.k)
        assert row.rows == n
        assert row.classes == len({s[i] for s in signatures})
        assert row.linked_classes == len(linked)
        assert row.rows_below_k_linked == below
        assert math.isclose(row.share_below_k_linked, below / n)
        assert row.min_linked_class_size == min(linked.values())


def test_linkage_of_one_release_keeps_its_classes(spark):
    rel = L.local_release(odd_records(spark), 4, 3)
    row = linkage_risk([(4, 3, rel.recoding.mapping)]).first()
    assert row.linked_classes == row.classes
    assert row.rows_below_k_linked == 0 and row.min_linked_class_size >= 4


def _majority(values: pd.Series):
    counts = values.value_counts()
    top = counts.max()
    return min(v for v, c in counts.items() if c == top)


def test_inference_risk_matches_pandas_model(spark):
    release = L.local_release(odd_records(spark), 4, 3).rows
    got = inference_risk(release).first()

    split = F.pmod(F.xxhash64("case_id"), F.lit(100)) < 20
    pdf = release.select("location", "birth_date", "race_color", split.alias("test")).toPandas()
    train, test = pdf[~pdf.test], pdf[pdf.test]
    chance = _majority(train.race_color)
    model = {key: _majority(g.race_color) for key, g in train.groupby(["location", "birth_date"])}
    preds = [model.get((a, b), chance) for a, b in zip(test.location, test.birth_date)]
    hits = int(np.sum(np.array(preds, dtype=object) == test.race_color.to_numpy(dtype=object)))
    chance_hits = int((test.race_color == chance).sum())

    assert got.train_rows == len(train) and got.test_rows == len(test)
    assert got.target_values == train.race_color.nunique()
    assert math.isclose(got.accuracy, hits / len(test))
    assert math.isclose(got.chance_accuracy, chance_hits / len(test))
    assert math.isclose(got.lift, (hits / len(test)) / (chance_hits / len(test)))


def test_inference_split_keeps_versions_of_a_case_together(spark):
    # Made-up rows: case 1 arrives twice, and both versions must fall on one side.
    rows = [(1, "A", "01/2000", "PARDA"), (1, "A", "01/2000", "PARDA"), (2, "A", "01/2000", "BRANCA")]
    df = spark.createDataFrame(rows, "case_id long, location string, birth_date string, race_color string")
    got = inference_risk(df, test_share_percent=100).first()
    assert got.train_rows == 0 and got.test_rows == 3


def _raw_sizes(spark):
    pdf = odd_records(spark).select("location", "birth_date").toPandas().fillna("")
    return pdf.groupby(["location", "birth_date"]).size().to_numpy()


def test_approx_class_count_within_error(spark):
    sizes = _raw_sizes(spark)
    got = R.approx_class_count(odd_records(spark)).first()
    assert got.rows == int(sizes.sum())
    # Relative standard deviation 0.5%; four deviations is far outside chance.
    assert abs(got.classes_estimate - len(sizes)) <= max(2, 0.02 * len(sizes))


def test_approx_class_size_quantiles_within_rank_error(spark):
    sizes = np.sort(_raw_sizes(spark))
    n = len(sizes)
    got = R.approx_class_size_quantiles(odd_records(spark)).first()
    assert got.classes == n
    for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
        lo = max(0, math.floor((q - 1e-4) * n) - 1)
        hi = min(n - 1, math.ceil((q + 1e-4) * n))
        assert sizes[lo] <= getattr(got, name) <= sizes[hi], name
