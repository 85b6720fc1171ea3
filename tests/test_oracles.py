"""Each deterministic job against the reference SQL that states its result, run on DuckDB."""

from __future__ import annotations

import pytest

from sitemod.plans import features, labels, reports, sites
from tests.conftest import duck
from tests.helpers import multiset, same_rows

CASES = [
    (labels.project_label_columns, labels.PROJECT_LABEL_COLUMNS_SQL),
    (labels.label_reads, labels.LABEL_READS_SQL),
    (labels.drop_unlabelled_reads, labels.DROP_UNLABELLED_READS_SQL),
    (labels.label_site_coverage, labels.LABEL_SITE_COVERAGE_SQL),
    (sites.site_mean, sites.SITE_MEAN_SQL),
    (sites.site_median, sites.SITE_MEDIAN_SQL),
    (sites.site_min, sites.SITE_MIN_SQL),
    (sites.site_max, sites.SITE_MAX_SQL),
    (sites.site_std, sites.SITE_STD_SQL),
    (sites.site_last, sites.SITE_LAST_SQL),
    (sites.site_read_counts, sites.SITE_READ_COUNT_SQL),
    (sites.merge_site_statistics, sites.MERGE_SITE_STATISTICS_SQL),
    (sites.split_kmer, sites.SPLIT_KMER_SQL),
    (sites.motif_flags, sites.MOTIF_FLAGS_SQL),
    (sites.flank_one_hot, sites.FLANK_ONE_HOT_SQL),
    (sites.sequence_features, sites.SEQUENCE_FEATURES_SQL),
    (sites.shortlist_features, sites.SHORTLIST_FEATURES_SQL),
    (features.standardize_dataset, features.STANDARDIZE_DATASET_SQL),
    (features.standardize_per_sample, features.STANDARDIZE_PER_SAMPLE_SQL),
    (features.standardize_per_sample_with_count, features.STANDARDIZE_PER_SAMPLE_WITH_COUNT_SQL),
    (features.scaling_statistics, features.SCALING_STATISTICS_SQL),
    (features.feature_matrix, features.FEATURE_MATRIX_SQL),
    (reports.measure_missing_counts, reports.MEASURE_MISSING_COUNTS_SQL),
    (reports.site_depth_summary, reports.SITE_DEPTH_SUMMARY_SQL),
]

READ_LEVEL = {labels.label_reads, labels.drop_unlabelled_reads}


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf001, job, sql):
    df = job(spark, sf001)
    rel = duck(sf001).sql(sql)
    assert df.columns == rel.columns
    got, expected = df.collect(), rel.fetchall()
    if job in READ_LEVEL:
        assert multiset(got) == multiset(expected)
    else:
        assert same_rows(got, expected)


def test_order_sites_matches_sql_in_order(spark, sf001):
    got = [tuple(r) for r in sites.order_sites(spark, sf001).collect()]
    expected = duck(sf001).sql(sites.ORDER_SITES_SQL).fetchall()
    assert got == [tuple(r) for r in expected]
    assert [r[-1] for r in got] == list(range(1, len(got) + 1))


def test_order_sites_numeric_positions(spark, sf001):
    rows = sites.order_sites(spark, sf001).collect()
    keys = [(r.sample, r.transcript_id, r.transcript_position, r.kmer) for r in rows]
    assert keys == sorted(keys)
