"""Feature files hold every patient once, and their lines match the samples they were written from."""

import glob
import math

from medtrail.operators import features
from medtrail.plans import learning as L


def written(pairs, places):
    return "".join(f" {f}:{math.floor(v * 10 ** places + 0.5) / 10 ** places:.{places}f}" for f, v in sorted(pairs))


def lines_of(folder):
    return [line.rstrip("\n") for part in sorted(glob.glob(f"{folder}/part-*")) for line in open(part, encoding="utf-8")]


def test_layouts(spark, sf001, out_dir):
    got = {}
    for r in L.patient_feature_files(spark, sf001, out_dir + "/files").collect():
        assert got.setdefault(r.layout, {}).setdefault(r.patient_id, r.line) is r.line
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    built = features.mixed_samples(table("patient_events"), table("mortality"), table("feature_map"))
    samples = built["samples"].collect()
    assert got["id_label"] == {r.patient_id: f"{r.patient_id} {float(r.label)}{written(r.features, 3)}" for r in samples}

    rows = {r.patient_id: r.features for r in L._new_patient_rows(table("holdout_events"), table("feature_map"), built["maxima"]).collect()}
    new = sorted(r.patient_id for r in table("holdout_events").select("patient_id").distinct().collect())
    assert got["id"] == {p: f"{p}{written(rows.get(p, []), 3)}" for p in new}
    assert got["placeholder"] == {p: f"1{written(rows.get(p, []), 6)}" for p in new}
    for layout, patients in got.items():
        assert lines_of(f"{out_dir}/files/{layout}") == [patients[p] for p in sorted(patients)]
