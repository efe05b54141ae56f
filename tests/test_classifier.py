import numpy as np
import pytest
from pyspark.sql import functions as F

from galecast.plans.classifier import (as_csv_features, labelled_lines, load_classifier,
                                       read_labelled_csv, score, train, write_labelled_csv)
from galecast.session import shared_folder
from galecast.sources.tables import SAMPLES


def samples(spark, n=400, seed=0):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = int(i % 3 == 0)
        vib = float(rng.normal(3.0 if label else 1.0, 0.3))
        gear = None if i % 17 == 0 else float(rng.normal(60, 5))
        rows.append((i, label if i % 50 else None, "T", None, vib, gear, float(rng.normal(50, 3)),
                     float(rng.normal(0, 0.05)), float(rng.normal(1, 0.2)),
                     None if i % 11 == 0 else float(rng.uniform(0, 8000))))
    return spark.createDataFrame(rows, SAMPLES)


def test_csv_round_trip_is_exact(spark):
    src = samples(spark)
    path = shared_folder(spark, "csv")
    write_labelled_csv(src, path)
    back = read_labelled_csv(spark, path)
    cols = ["label", "vib_rms", "gearbox_temp", "oil_temp", "power_dev", "rpm_std",
            "hours_since_service"]
    want = sorted(tuple(r) for r in src.where("label IS NOT NULL").select(*cols).collect())
    got = sorted(tuple(r) for r in back.collect())
    assert got == want
    line = labelled_lines(src).where("sample_id = 3").first()["line"]
    assert line.split(",")[0] == "1" and line.count(",") == 6


def test_reader_skips_malformed_lines(spark, tmp_path):
    p = tmp_path / "in.csv"
    p.write_text("1,0.5,,3,4,5,6\nx,1,2,3,4,5,6\n0,1,2\n0,1,2,3,4,5,6\n")
    rows = sorted(tuple(r) for r in read_labelled_csv(spark, str(p)).collect())
    assert rows == [(0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0), (1, 0.5, None, 3.0, 4.0, 5.0, 6.0)]


def test_classifier_separates_and_reloads(spark):
    src = samples(spark)
    labelled = as_csv_features(src.where("label IS NOT NULL"))
    model = train(labelled)
    path = shared_folder(spark, "clf")
    model.write().save(path)
    scored = score(model, labelled, ["sample_id", "label"])
    again = score(load_classifier(spark, path), labelled, ["sample_id", "label"])
    acc = scored.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.95
    a = {r["sample_id"]: r["probability"] for r in scored.collect()}
    b = {r["sample_id"]: r["probability"] for r in again.collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)
    assert scored.count() == labelled.count()        # null features keep their rows
    with pytest.raises(FileNotFoundError):
        load_classifier(spark, path + "-missing")
