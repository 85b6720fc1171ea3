"""Reports and approximate statistics against brute-force counts; study comparison laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitemod.plans import ingest, reports, scoring, sites
from sitemod.schema import MEASURES, SITE_KEYS
from sitemod.sources import tables


def test_approx_medians_stay_within_the_rank_bound(spark, sf001):
    approx = sites.approx_site_quantiles(spark, sf001)
    values = tables.site_reads(spark, sf001).groupBy(*SITE_KEYS).agg(
        *[F.sort_array(F.collect_list(m)).alias(m) for m in MEASURES], F.count(F.lit(1)).alias("n_rows")
    )
    for r in approx.join(values, SITE_KEYS).collect():
        assert r.read_count == r.n_rows
        for m in MEASURES:
            v, a = r[m], r[f"{m}_median_approx"]
            if not v:
                assert a is None
                continue
            n = len(v)
            below, upto = sum(x < a for x in v), sum(x <= a for x in v)
            assert upto > below, "the estimate is one of the site's values"
            assert any(abs(k - n / 2) <= max(1, 0.01 * n) for k in range(below + 1, upto + 1))


def test_approx_coverage_within_five_percent(spark, sf001):
    got = {r.sample: r for r in reports.approx_sample_coverage(spark, sf001).collect()}
    reads = tables.site_reads(spark, sf001, normalize=False)
    exact = reads.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("transcript_id", "transcript_position", "kmer").alias("s"),
        F.countDistinct("transcript_id").alias("t"),
    ).collect()
    for e in exact:
        g = got[e.sample]
        assert g.n_reads == e.n
        assert abs(g.approx_sites - e.s) <= 0.05 * e.s
        assert abs(g.approx_transcripts - e.t) <= 0.05 * e.t


def test_quality_report_adds_up(spark, sf001):
    report = {r.sample: r for r in ingest.ingest_quality_report(spark, sf001).collect()}
    reads = ingest.cast_position(spark, sf001)
    per_sample = {r.sample: r["count"] for r in reads.groupBy("sample").count().collect()}
    missing = reads.select("sample", sum(F.col(m).isNull().cast("int") for m in MEASURES).alias("m"))
    per_missing = {r.sample: r["s"] for r in missing.groupBy("sample").agg(F.sum("m").alias("s")).collect()}
    lines = {r.sample: r["count"] for r in tables.signal_lines(spark, sf001).groupBy("sample").count().collect()}
    bad = ingest.reject_malformed_lines(spark, sf001).groupBy("sample").count().collect()
    shape = ingest.reject_bad_reads(spark, sf001).groupBy("sample").count().collect()
    n_bad = {r.sample: r["count"] for r in bad}
    n_shape = {r.sample: r["count"] for r in shape}
    for s, r in report.items():
        assert r.n_lines == lines[s]
        assert r.n_invalid_json == n_bad.get(s, 0) and r.n_bad_shape == n_shape.get(s, 0)
        assert r.n_accepted == r.n_lines - r.n_invalid_json - r.n_bad_shape
        assert r.n_reads == per_sample.get(s, 0)
        assert r.n_missing_values == per_missing.get(s, 0)


def test_missing_counts_never_exceed_rows(spark, sf001):
    for r in reports.measure_missing_counts(spark, sf001).collect():
        assert r.n_null + r.n_nan <= r.n_reads


def test_cell_line_comparison_laws(spark, sf001):
    out = scoring.compare_cell_lines(spark, sf001).collect()
    assert out
    for r in out:
        assert r.min_score <= r.mean_score + 1e-12 and r.mean_score <= r.max_score + 1e-12
        assert 1 <= r.n_samples


def test_motif_score_summary_matches_a_brute_force_count(spark, sf001):
    import re
    from collections import defaultdict
    out = {(r.cell_line, r.motif): r for r in scoring.motif_score_summary(spark, sf001).collect()}
    scores = scoring.score_study_end_to_end(spark, sf001).collect()
    lines = {r.sample: r.cell_line for r in tables.sample_sheet(spark, sf001).collect()}
    groups = defaultdict(list)
    for r in scores:
        m = re.search(r"[AGT][GA]AC[ACT]", r.kmer[1:-1])
        groups[(lines[r.sample], m.group(0) if m else None)].append(r.score)
    assert out.keys() == groups.keys()
    for k, v in groups.items():
        assert out[k].n_sites == len(v)
        assert abs(out[k].mean_score - sum(v) / len(v)) < 1e-12
        assert out[k].min_score == min(v) and out[k].max_score == max(v)
