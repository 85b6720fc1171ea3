"""Labels (usable rows, repeats, class balance, CSV binding) and the writers' round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sitemod.operators import labels as lab
from sitemod.plans import ingest
from sitemod.plans.labels import class_balance, training_sites
from sitemod.sources import labels as label_source
from sitemod.sources import sinks, tables
from tests.helpers import multiset

LABELS = "gene_id string, transcript_id string, transcript_position bigint, label int"


def test_empty_gene_dropped_and_repeats_count_once(spark):
    labels = spark.createDataFrame(
        [("G1", "T", 1, 1), ("G1", "T", 1, 1), ("", "T", 2, 0), (None, "T", 3, 0), ("G2", "T", 4, 0)], LABELS
    )
    usable = lab.usable_labels(labels).collect()
    assert sorted((r.transcript_position, r.label) for r in usable) == [(1, 1), (4, 0)]
    reads = spark.createDataFrame([("S", "T", 1, "A", 0), ("S", "T", 2, "A", 1), ("S", "T", 9, "A", 2)],
                                  "sample string, transcript_id string, transcript_position bigint, kmer string, read_idx bigint")
    for m in ["dwell_m1", "sd_m1", "mean_m1", "dwell_c", "sd_c", "mean_c", "dwell_p1", "sd_p1", "mean_p1"]:
        reads = reads.withColumn(m, F.lit(1.0))
    labelled = lab.label_reads(reads, labels).collect()
    assert len(labelled) == 3
    got = {r.transcript_position: (r.gene_id, r.label) for r in labelled}
    assert got == {1: ("G1", 1), 2: (None, 0), 9: (None, None)}


def test_one_class_fails_clearly(spark):
    sites = spark.createDataFrame([("S", "T", 1, "A", "G", 0)],
                                  "sample string, transcript_id string, transcript_position bigint, kmer string, gene_id string, label int")
    with pytest.raises(Exception, match="both classes"):
        lab.class_counts(sites).collect()
    with pytest.raises(ValueError, match="both classes"):
        lab.positive_weight(sites)


def test_class_balance_counts_training_sites(spark, sf001):
    row = class_balance(spark, sf001).first()
    n = training_sites(spark, sf001).groupBy("label").count().collect()
    counts = {r["label"]: r["count"] for r in n}
    assert (row.n_negative, row.n_positive) == (counts[0], counts[1])
    assert row.positive_weight == pytest.approx(counts[0] / counts[1])


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(",".join(header) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")


def test_label_csv_binds_columns_by_header(spark, scratch):
    rows = [("G1", "T1", 5, 1), ("", "T2", 6, 0), ("G3", "T3", 7, 0)]
    _write_csv(f"{scratch}/a/one.csv", ["gene_id", "transcript_id", "transcript_position", "label"], rows[:1])
    _write_csv(f"{scratch}/b/two.csv", ["label", "transcript_position", "gene_id", "transcript_id"],
               [(r[3], r[2], r[0], r[1]) for r in rows[1:2]])
    _write_csv(f"{scratch}/c/three.csv", ["transcript_id", "label", "transcript_position", "gene_id"],
               [(r[1], r[3], r[2], r[0]) for r in rows[2:]])
    got = label_source.read_label_csv(spark, f"{scratch}/*/*.csv")
    assert got.dtypes == [("gene_id", "string"), ("transcript_id", "string"),
                          ("transcript_position", "bigint"), ("label", "int")]
    assert multiset(got.collect()) == multiset([("G1", "T1", 5, 1), (None, "T2", 6, 0), ("G3", "T3", 7, 0)])


def test_staged_reads_rewrite_replaces_only_written_samples(spark, sf001, scratch):
    reads = tables.site_reads(spark, sf001, normalize=False)
    path = f"{scratch}/staged"
    sinks.write_staged_reads(reads, path)
    before = multiset(sinks.read_staged_reads(spark, path).collect())
    one = reads.where(F.col("sample") == "LinE_directRNA_replicate1_run1")
    sinks.write_staged_reads(one, path)
    after = multiset(sinks.read_staged_reads(spark, path).collect())
    assert after == before
    folders = sorted(d for d in os.listdir(path) if d.startswith("sample="))
    assert folders == sorted(f"sample={r.sample}" for r in reads.select("sample").distinct().collect())


def test_scores_csv_round_trip_and_order(spark, scratch):
    rows = [("S1", "T2", 30, "AAGACCA", 0.0005), ("S1", "T2", 7, "AAGACCA", 0.25),
            ("S1", "T1", 244, "GGACTAA", 0.5), ("S1", "T1", 244, "AAGACCA", 0.75), ("S2", "T1", 1, "A", 1.0)]
    scores = spark.createDataFrame(rows, "sample string, transcript_id string, transcript_position bigint, kmer string, score double")
    path = f"{scratch}/scores"
    sinks.write_scores_csv(scores, path)
    back = sinks.read_scores_csv(spark, path)
    assert multiset(back.collect()) == multiset([(r[0], r[1], r[2], r[4]) for r in rows])
    text = []
    folder = f"{path}/sample=S1"
    for name in sorted(os.listdir(folder)):
        if name.endswith(".csv"):
            with open(f"{folder}/{name}") as fh:
                lines = fh.read().splitlines()
            assert lines[0] == "transcript_id,transcript_position,score"
            text += lines[1:]
    assert [tuple(t.split(",")[:2]) for t in text] == [("T1", "244"), ("T1", "244"), ("T2", "7"), ("T2", "30")]
    assert [float(t.split(",")[2]) for t in text] == [0.75, 0.5, 0.25, 0.0005]


def test_restage_replaces_one_sample(spark, sf001, scratch):
    path = f"{scratch}/restaged"
    once = multiset(ingest.ingest_samples(spark, sf001, staged_path=f"{scratch}/once").drop("read_idx").collect())
    twice = ingest.restage_sample(spark, sf001, "LinB_directRNA_replicate2_run2", staged_path=path)
    assert multiset(twice.drop("read_idx").collect()) == once
