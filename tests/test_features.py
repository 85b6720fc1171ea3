"""Sequence flags, site statistics edge cases and standardisation rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sitemod.functions.sequence import sequence_flag_columns, split_kmer_columns
from sitemod.operators import features as feat
from sitemod.operators import scaling
from sitemod.operators.statistics import site_statistics
from sitemod.plans import features as fplans
from sitemod.schema import MEASURES, MOTIF_FLAGS, SEQUENCE_FLAGS, SHORTLIST_STATS, SITE_VALUES

READ_COLS = "sample string, transcript_id string, transcript_position bigint, kmer string, read_idx bigint, " + \
    ", ".join(f"{m} double" for m in MEASURES)


def reads_df(spark, rows):
    """Rows of (sample, tx, pos, kmer, read_idx, dwell_c); other measures copy dwell_c."""
    full = [(s, t, p, k, i, *([v] * 9)) for s, t, p, k, i, v in rows]
    return spark.createDataFrame(full, READ_COLS)


def test_motif_flags_containment_and_case(spark):
    df = spark.createDataFrame([("AAGACCA",), ("aagacca",), ("NGGACCA",), ("TTTTTTT",), ("GGACTGG",)], "kmer string")
    out = {r.kmer: r for r in df.select("kmer", *[c.alias(n) for n, c in sequence_flag_columns().items()]).collect()}
    assert out["AAGACCA"].motif_agacc == 1 and sum(out["AAGACCA"][f] for f in MOTIF_FLAGS) == 1
    assert sum(out["aagacca"][f] for f in SEQUENCE_FLAGS) == 0
    assert out["NGGACCA"].motif_ggacc == 1
    assert sum(out["NGGACCA"][f] for f in ["first_a", "first_c", "first_g", "first_t"]) == 0
    assert out["NGGACCA"].last_a == 1
    assert sum(out["TTTTTTT"][f] for f in MOTIF_FLAGS) == 0
    # The motif must lie inside the middle five letters: GGACT starts at letter 1 here.
    assert out["GGACTGG"].motif_ggact == 0


def test_split_kmer_round_trip(spark):
    df = spark.createDataFrame([("AAGACCA",), ("AC",), ("A",), ("",)], "kmer string")
    rows = df.select("kmer", *[c.alias(n) for n, c in split_kmer_columns().items()]).collect()
    for r in rows:
        assert r.first_base + r.middle + r.last_base == r.kmer


def test_last_skips_missing_final_value_and_std_of_one(spark):
    rows = [("S", "T", 1, "AAGACCA", 0, 1.0), ("S", "T", 1, "AAGACCA", 5, 2.0),
            ("S", "T", 1, "AAGACCA", 9, float("nan")), ("S", "T", 1, "AAGACCA", 7, None),
            ("S", "T", 2, "AAGACCA", 3, 4.0)]
    stats = {r.transcript_position: r for r in site_statistics(reads_df(spark, rows)).collect()}
    assert stats[1].dwell_c_last == 2.0
    assert stats[1].read_count == 4
    assert stats[1].dwell_c_mean == 1.5 and stats[1].dwell_c_median == 1.5 and stats[1].dwell_c_max == 2.0
    assert stats[2].dwell_c_std == 0.0


def test_all_missing_measure_gives_null(spark):
    rows = [("S", "T", 1, "AAGACCA", 0, None), ("S", "T", 1, "AAGACCA", 1, float("nan"))]
    r = site_statistics(reads_df(spark, rows)).first()
    assert all(r[f"dwell_c_{s}"] is None for s in ["mean", "median", "min", "max", "std", "last"])
    assert r.read_count == 2


def test_two_kmers_at_one_position_are_two_sites(spark):
    rows = [("S", "T", 1, "AAGACCA", 0, 1.0), ("S", "T", 1, "GGACTTT", 1, 2.0)]
    assert site_statistics(reads_df(spark, rows)).count() == 2


def _sites(spark, values_by_sample):
    rows = []
    for s, vals in values_by_sample.items():
        for i, v in enumerate(vals):
            rows.append((s, "T", i, "AAGACCA", 0, v))
    return feat.site_feature_columns(reads_df(spark, rows))


def test_constant_column_and_single_site_give_zero(spark):
    sites = _sites(spark, {"A": [0.1, 0.1, 0.1], "B": [5.0]})
    scaled = scaling.standardize(sites, SITE_VALUES, cast_double=["read_count"]).collect()
    for r in scaled:
        assert r.dwell_c_mean == 0.0 and r.read_count == 0.0


def test_each_sample_is_centred_on_its_own(spark):
    sites = _sites(spark, {"A": [1.0, 3.0], "B": [101.0, 103.0, 105.0]})
    scaled = scaling.standardize(sites, ["dwell_c_mean"]).collect()
    by = {}
    for r in scaled:
        by.setdefault(r.sample, []).append(r.dwell_c_mean)
    assert sorted(by["A"]) == [-1.0, 1.0]
    assert sorted(round(x, 6) for x in by["B"]) == [-1.224745, 0.0, 1.224745]


def test_null_values_stay_null_and_are_left_out_of_the_statistics(spark):
    sites = _sites(spark, {"A": [1.0, 3.0, None]})
    out = sorted((r.dwell_c_mean is None, r.dwell_c_mean) for r in scaling.standardize(sites, ["dwell_c_mean"]).collect())
    assert out[-1][0] and [x[1] for x in out[:2]] == [-1.0, 1.0]


def test_adding_a_sample_changes_no_other_sample(spark, sf001):
    from sitemod.sources import tables
    reads = tables.site_reads(spark, sf001)
    one = reads.where(F.col("sample") == "LinD_directRNA_replicate1_run1")
    alone = fplans.sample_model_features(one).collect()
    together = fplans.sample_model_features(reads).where(F.col("sample") == "LinD_directRNA_replicate1_run1").collect()
    from tests.helpers import same_rows
    assert same_rows(alone, together)


def test_per_dataset_and_per_sample_scaling_agree_except_read_count(spark, sf001):
    from sitemod.sources import tables
    reads = tables.site_reads(spark, sf001)
    raw = fplans.sample_model_features(reads)
    scaled = fplans.sample_model_features(reads, scale_count=True)
    keys = ["sample", "transcript_id", "transcript_position", "kmer"]
    a = {tuple(r[k] for k in keys): r for r in raw.collect()}
    b = {tuple(r[k] for k in keys): r for r in scaled.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in SHORTLIST_STATS:
            assert a[k][c] == pytest.approx(b[k][c], abs=1e-9) or (a[k][c] is None and b[k][c] is None)
    assert dict(raw.dtypes)["read_count"] == "bigint" and dict(scaled.dtypes)["read_count"] == "double"


def test_legacy_names_round_trip(spark, sf001):
    from sitemod.operators.naming import from_legacy_names, to_legacy_names
    from sitemod.plans import sites as site_jobs
    short = site_jobs.shortlist_features(spark, sf001)
    renamed = to_legacy_names(short)
    assert "central mean signal_read_std" in renamed.columns and "Read counts" in renamed.columns
    assert "AGACA_motif" in renamed.columns and "First_Nucleotide_A" in renamed.columns
    assert "Nucleotide Sequence" in renamed.columns
    assert from_legacy_names(renamed).columns == short.columns
