"""Jobs that start from files, on signal and label files made up here."""

from __future__ import annotations

import gzip
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from sitemod.operators.statistics import site_statistics
from sitemod.plans import files
from sitemod.sources import signals


def _lines(seed: int, n: int = 160, shift: float = 0.0) -> list[str]:
    """One site a line; every fourth site has wider signals when it is to be told apart."""
    rng = random.Random(seed)
    return [
        json.dumps({f"T{i % 9}": {str(i): {"AAGACCA": [[rng.gauss(5, 1 + shift * (i % 4 == 0)) for _ in range(9)] for _ in range(6)]}}})
        for i in range(n)
    ]


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with (gzip.open(path, "wt") if path.endswith(".gz") else open(path, "w")) as out:
        out.write("\n".join(lines) + "\n")


def test_cutting_a_sample_into_files_changes_nothing(spark, scratch):
    lines = _lines(1) + _lines(2) + ["{broken"]
    for name, parts in {"one": 1, "many": 4}.items():
        for i in range(parts):
            _write(f"{scratch}/{name}/data/S_1/data-{i:02}.json", lines[i * len(lines) // parts:(i + 1) * len(lines) // parts])
    one, many = (files.featurize_folders(spark, f"{scratch}/{name}", f"{scratch}/{name}/out") for name in ("one", "many"))
    key = ["transcript_id", "transcript_position"]
    a, b = (df.orderBy(*key).collect() for df in (one, many))
    assert len(a) == 160
    for x, y in zip(a, b, strict=True):
        assert tuple(x)[:4] == tuple(y)[:4] and tuple(x)[4:] == pytest.approx(tuple(y)[4:], abs=1e-9)
    raw = signals.read_signal_files(spark, f"{scratch}/many/data/*/*.json", signals.sample_from_folder(F.col("file_path")))
    assert [r["line"] for r in raw.orderBy("line_no").collect()] == lines
    assert sorted(r["line_no"] for r in raw.collect()) == list(range(len(lines)))
    rejects = spark.read.parquet(f"{scratch}/many/out/_rejects").collect()
    assert [(r["line"], r["reason"], os.path.basename(r["file_path"])) for r in rejects] == [("{broken", "invalid_json", "data-03.json")]


@pytest.mark.parametrize("rest", [["{}"], []])
def test_a_sample_without_reads_loses_its_old_rows(spark, scratch, rest):
    for sample in ("S_1", "S_2"):
        _write(f"{scratch}/data/{sample}/data.json", _lines(3, 20))
    assert files.featurize_folders(spark, scratch, f"{scratch}/out").count() == 40
    with open(f"{scratch}/data/S_1/data.json", "w") as out:
        out.writelines(rest)
    got = files.featurize_folders(spark, scratch, f"{scratch}/out")
    assert [r["sample"] for r in got.select("sample").distinct().collect()] == ["S_2"]


def test_training_scoring_and_stored_features_by_path(spark, scratch):
    _write(f"{scratch}/files/known.json.gz", _lines(4, 400, shift=4))
    _write(f"{scratch}/files/other.json.gz", _lines(5, 100, shift=4))
    labels = [f"{int(i % 4 == 0)},G{i % 9},{i},T{i % 9}" for i in range(400)]
    _write(f"{scratch}/labels.csv", ["label,gene_id,transcript_position,transcript_id", *labels])
    files.train_from_files(spark, f"{scratch}/files/known.json.gz", f"{scratch}/labels.csv", f"{scratch}/model", f"{scratch}/rejects")
    scores = files.predict_files(spark, f"{scratch}/files/*.json.gz", f"{scratch}/model", f"{scratch}/out")
    other = {r["transcript_position"]: r["score"] for r in scores.where("sample = 'other'").collect()}
    assert len(other) == 100 and scores.count() == 500
    means = [sum(v for p, v in other.items() if (p % 4 == 0) == positive) for positive in (True, False)]
    assert means[0] / 25 > means[1] / 75 + 0.3

    _write(f"{scratch}/raw/data/A_b_1/data.json", _lines(5, 100, shift=4))
    stored = files.featurize_folders(spark, f"{scratch}/raw", f"{scratch}/raw/out")
    # Columns in another order, as an earlier run may have stored them.
    stored.select(*reversed(stored.columns)).drop("sample").coalesce(1).write.parquet(f"{scratch}/features/A_b_1_final.parquet")
    got = files.score_feature_files(spark, f"{scratch}/features", f"{scratch}/model", f"{scratch}/scores")
    direct = files.mdl.score(files.mdl.load_model(f"{scratch}/model"), stored, keep=files.SITE_KEYS)
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in direct.collect()}


def test_last_read_follows_files_then_lines(spark, scratch):
    for i in (2, 10, 1):
        _write(f"{scratch}/data/S/part-{i:02}.json", [f'{{"T": {{"1": {{"K": [[{i}.{k}]]}}}}}}' for k in range(3)])
    lines = signals.read_signal_files(spark, f"{scratch}/data/*/*.json", signals.sample_from_folder(F.col("file_path")))
    assert site_statistics(signals.parse_signal_lines(lines).reads, stats=["last"]).first()["dwell_m1_last"] == 10.2
