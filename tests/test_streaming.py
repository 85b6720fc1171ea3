"""Streaming jobs end in the batch result, whatever the arrival order and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitemod.operators import features as feat
from sitemod.operators import model as mdl
from sitemod.plans.features import sample_model_features, training_features
from sitemod.operators.statistics import site_statistics
from sitemod.schema import MEASURES, READS_SCHEMA, SITE_KEYS
from sitemod.sources import signals, tables
from sitemod.streaming import features as stream_features
from sitemod.streaming import ingest as stream_ingest
from sitemod.streaming import scoring
from tests.helpers import multiset, same_rows


def test_staging_stream_survives_restart_without_loss_or_duplication(spark, sf001, scratch):
    chosen = tables.samples_where(spark, sf001, format="json")
    landed = spark.read.parquet(tables.table_path(sf001, "signal_lines")).join(chosen, "sample", "left_semi")
    landed = landed.select("sample", "file_path", "line_no", "landed_at", "line")
    # Lines land in arrival order: the first half by landed_at, then the rest (late lines included).
    micros = F.unix_micros(F.col("landed_at"))
    middle = landed.agg(F.percentile_approx(micros, 0.5)).first()[0]
    first = landed.where(micros <= middle)
    second = landed.where(micros > middle)
    landing, staged, rejects, ckpt = (f"{scratch}/{x}" for x in ("landing", "staged", "rejects", "ckpt"))
    first.coalesce(2).write.parquet(f"{landing}/a")
    stream_ingest.start_signal_staging(spark, landing, staged, rejects, ckpt).awaitTermination()
    second.coalesce(2).write.parquet(f"{landing}/b")
    stream_ingest.start_signal_staging(spark, landing, staged, rejects, ckpt).awaitTermination()
    got = stream_ingest.read_staged(spark, staged)
    batch = signals.parse_signal_lines(landed.drop("landed_at"))
    assert multiset(got.collect()) == multiset(batch.reads.collect())
    assert multiset(stream_ingest.read_rejects(spark, rejects).collect()) == multiset(batch.rejects.collect())


def test_site_feature_stream_equals_batch(spark, sf001, scratch):
    reads = tables.site_reads(spark, sf001, normalize=False)
    for i in range(3):
        reads.where(F.pmod(F.xxhash64(*reads.columns), F.lit(3)) == i).coalesce(1).write.parquet(f"{scratch}/in/p{i}")
    q = stream_features.start_site_features(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck")
    q.awaitTermination()
    got = stream_features.current_site_features(spark, f"{scratch}/out")
    expected = feat.site_features_map(feat.site_feature_columns(tables.site_reads(spark, sf001)))
    assert same_rows(got.collect(), expected.collect())


def made_up_reads(spark, sites, first_idx=0):
    """Invented reads: the given number at each site, some of their measures missing."""
    def measure(site, i, m):
        return (None, float("nan"), 0.1 * site + m, 1.0 * ((i * 7 + m) % 5), 0.3 * i)[(i + m) % 5]

    rows = [
        ("S", f"T{site}", site, "GGACTAA", first_idx + i, *[measure(site, i, m) for m in range(len(MEASURES))])
        for site, n in sites.items() for i in range(n)
    ]
    return spark.createDataFrame(rows, READS_SCHEMA)


def test_live_features_write_only_what_a_batch_brought(spark, scratch):
    first, second = made_up_reads(spark, {1: 4, 2: 1, 3: 9}, first_idx=50), made_up_reads(spark, {2: 6, 4: 2})
    paths = [f"{scratch}/{name}" for name in ("in", "out", "ck")]
    for i, reads in enumerate((first, second)):
        reads.coalesce(1).write.parquet(f"{paths[0]}/{i}")
        stream_features.start_site_features(spark, *paths).awaitTermination()
    # Reads of earlier batches are neither stored again nor do their sites get a new version.
    stored = spark.read.schema(stream_features.STORED_SCHEMA).parquet(f"{paths[2]}/site_reads")
    kept = stored.groupBy("batch_id", "transcript_position").agg(F.sum("n")).collect()
    assert sorted(map(tuple, kept)) == [(0, 1, 4), (0, 2, 1), (0, 3, 9), (1, 2, 6), (1, 4, 2)]
    versions = spark.read.parquet(paths[1]).select("batch_id", "transcript_position").collect()
    assert sorted(map(tuple, versions)) == [(0, 1), (0, 2), (0, 3), (1, 2), (1, 4)]
    expected = feat.site_features_map(feat.site_feature_columns(first.unionByName(second)))
    assert same_rows(stream_features.current_site_features(spark, paths[1]).collect(), expected.collect())


def test_stored_reads_of_deep_sites_give_the_same_statistics(spark):
    reads = made_up_reads(spark, {1: 12, 2: 3, 3: 1, 4: 30})
    stored = stream_features.group_by_site(reads.where("read_idx % 3 = 0")).unionByName(
        stream_features.group_by_site(reads.where("read_idx % 3 > 0")))
    expected = site_statistics(reads).collect()
    assert same_rows(stream_features.stored_site_statistics(stored).collect(), expected)
    assert same_rows(stream_features.stored_site_statistics(stored, deep_reads=5).collect(), expected)


def test_late_announcements_and_late_reads_are_scored(spark, sf001, scratch):
    reads = tables.site_reads(spark, sf001, normalize=False)
    names = sorted(r["sample"] for r in reads.select("sample").distinct().collect())[:2]
    counts = reads.where(F.col("sample").isin(names)).groupBy("sample").agg(F.count("*").alias("n_reads"))
    parity = F.pmod(F.xxhash64(*reads.columns), F.lit(2))
    rows = training_features(spark, sf001)
    model = mdl.train_classifier(rows, maxIter=2, minInstancesPerNode=2)
    paths = [f"{scratch}/{name}" for name in ("reads", "manifest", "staged", "scores", "checkpoint")]

    def arrive(name, new_reads=None, announced=None):
        if new_reads is not None:
            new_reads.coalesce(1).write.parquet(f"{paths[0]}/{name}")
        if announced is not None:
            announced.coalesce(1).write.mode("append").parquet(paths[1])
        scoring.start_sample_scoring(spark, model, *paths).awaitTermination()
        return {r["sample"]: r["n"] for r in scoring.read_scores(spark, paths[3]).groupBy("sample").agg(F.count("*").alias("n")).collect()}

    # The first sample is complete; the second comes with half its reads, and is not announced.
    both = reads.where((F.col("sample") == names[0]) | ((F.col("sample") == names[1]) & (parity == 0)))
    assert set(arrive("a", both, counts.where(F.col("sample") == names[0]))) == {names[0]}
    half = both.where(F.col("sample") == names[1])
    early = half.groupBy("sample").agg(F.count("*").alias("n_reads"))
    assert arrive("b", announced=early)[names[1]] == half.select("transcript_id", "transcript_position", "kmer").distinct().count()
    arrive("c", reads.where((F.col("sample") == names[1]) & (parity == 1)))
    expected = mdl.score(model, sample_model_features(tables.site_reads(spark, sf001).where(F.col("sample").isin(names))), keep=SITE_KEYS)
    assert same_rows(scoring.read_scores(spark, paths[3]).collect(), expected.collect())
