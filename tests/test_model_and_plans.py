"""Model checks (scores, save/load, accuracy on held-out genes) and physical plan checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.operators.statistics import site_statistics
from sitemod.plans import features as fplans
from sitemod.plans import model as mplans
from sitemod.sources import signals, tables


@pytest.fixture(scope="module")
def training(spark, sf01):
    return fplans.training_features(spark, sf01).persist()


@pytest.fixture(scope="module")
def fitted(training):
    return mdl.train_classifier(training)


def test_training_rows_have_weights_and_both_classes(training):
    rows = training.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.min("weight").alias("w")).collect()
    by = {r.label: r for r in rows}
    assert by[0].w == 1.0
    assert by[1].w == pytest.approx(by[0].n / by[1].n)


def test_scores_are_probabilities_and_learn_the_signal(spark, training, fitted):
    scored = mdl.score(fitted, training, keep=["label"])
    lo, hi = scored.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= lo <= hi <= 1.0
    assert mdl.area_under_roc(scored) >= 0.8


def test_saved_model_scores_equal_and_folder_suffices(spark, training, fitted, scratch):
    path = f"{scratch}/model"
    mdl.save_model(fitted, path)
    mdl.save_model(fitted, path)
    loaded = mdl.load_model(path)
    keys = ["sample", "transcript_id", "transcript_position", "kmer"]
    a = {tuple(r[k] for k in keys): r.score for r in mdl.score(fitted, training, keep=keys).collect()}
    b = {tuple(r[k] for k in keys): r.score for r in mdl.score(loaded, training.drop("weight", "label"), keep=keys).collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k] - b[k]) <= 1e-12 for k in a)


def test_heldout_genes_are_disjoint_and_cover_all_sites(spark, sf01):
    sites = mplans.gene_folds(fplans.labelled_training_sites(spark, sf01), 3)
    per_gene = sites.groupBy("gene_id").agg(F.countDistinct("fold").alias("n")).where(F.col("n") > 1)
    assert per_gene.count() == 0
    result = mplans.heldout_gene_evaluation(spark, sf01, k=3).collect()
    assert sum(r.n_test_sites for r in result) == sites.count()
    assert all(r.n_train_sites + r.n_test_sites == sites.count() for r in result)


def test_one_class_training_fails(spark):
    rows = spark.createDataFrame([("S", "T", i, "A", "G", 0) for i in range(3)],
                                 "sample string, transcript_id string, transcript_position bigint, kmer string, gene_id string, label int")
    with pytest.raises(ValueError, match="both classes"):
        fplans.scaled_training_rows(rows.select("*", *[F.lit(1.0).alias(c) for c in fplans.SITE_VALUES]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_statistics_plan_is_one_shuffle_without_python_or_join(spark, sf001):
    from sitemod.operators.features import model_feature_columns
    reads = spark.read.parquet(tables.table_path(sf001, "site_reads"))
    plan = _plan(model_feature_columns(reads))
    assert "Python" not in plan
    assert "Join" not in plan
    assert plan.count("Exchange") == 1


def test_full_statistics_plan_has_no_python(spark, sf001):
    plan = _plan(site_statistics(spark.read.parquet(tables.table_path(sf001, "site_reads"))))
    assert "Python" not in plan


def test_signal_parse_plan_stays_in_the_jvm(spark, sf001):
    lines = spark.read.parquet(tables.table_path(sf001, "signal_lines")).select("sample", "file_path", "line_no", "line")
    plan = _plan(signals.parse_signal_lines(lines).reads)
    assert "Python" not in plan
    assert "Exchange" not in plan


def test_small_scans_are_spread_and_wide_scans_are_not(spark, sf001):
    slots = spark.sparkContext.defaultParallelism
    assert tables.signal_lines(spark, sf001).rdd.getNumPartitions() >= slots
    wide = spark.range(0, 1000, 1, slots * 2)
    assert tables.spread(wide, ["id"]) is wide


def test_a_sample_stored_in_one_row_group_is_parsed_by_many_tasks(spark, scratch):
    slots = spark.sparkContext.defaultParallelism
    names = [f"s{i}" for i in range(2 * slots)]
    sheet = spark.createDataFrame([(s, "json" if s == "s0" else "gzip") for s in names], "sample string, format string")
    sheet.write.parquet(tables.table_path(scratch, "sample_sheet"))
    # A partition, file and row group for each sample.
    lines = spark.range(0, 800 * len(names), 1, len(names)).select(
        F.concat(F.lit("s"), F.expr("id div 800")).alias("sample"), F.lit("f").alias("file_path"),
        (F.col("id") % 800).alias("line_no"), F.lit("{}").alias("line"),
    )
    lines.write.parquet(tables.table_path(scratch, "signal_lines"))
    assert spark.read.parquet(tables.table_path(scratch, "signal_lines")).rdd.getNumPartitions() >= slots
    chosen = tables.lines_of_samples(spark, scratch, format="json")
    shares = [len(part) for part in chosen.select("line_no").rdd.glom().collect()]
    assert sum(shares) == 800 and max(shares) <= 400


def test_scan_prunes_columns(spark, sf001):
    reads = tables.site_reads(spark, sf001)
    plan = _plan(site_statistics(reads, stats=["min"], measures=["dwell_c"]))
    scan = [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line][0]
    assert "mean_p1" not in scan and "dwell_c" in scan
