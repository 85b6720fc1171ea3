"""Whole jobs over a folder of tables, against values computed in plain Python."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.plans import features, ingest, labels, model, scoring
from sitemod.schema import BASES, MEASURES, MODEL_INPUTS, MOTIFS, SHORTLIST_STATS, SITE_KEYS
from sitemod.sources import sinks, tables
from tests.test_signals import _brute


def _reads(spark, folder: str, **conditions: str) -> list[tuple]:
    """Sample, transcript, position, kmer and the nine measures of every read, in file order."""
    found = []
    for row in sorted(tables.lines_of_samples(spark, folder, **conditions).collect(), key=lambda r: (r.sample, r.line_no)):
        if _brute(row.line)[0] is None:
            for transcript, positions in json.loads(row.line).items():
                for position, kmers in positions.items():
                    for kmer, reads in kmers.items():
                        for read in reads:
                            values = [None if v is None or math.isnan(v) else float(v) for v in read]
                            found.append((row.sample, transcript, int(position), kmer, *values, *[None] * (9 - len(values))))
    return found


def _labels(spark, folder: str) -> dict[tuple, tuple]:
    rows = tables.label_info(spark, folder).collect()
    return {(r.transcript_id, r.transcript_position): (r.gene_id or None, r.label) for r in rows}


def _statistic(values: list, name: str):
    known = [v for v in values if v is not None]
    if not known:
        return None
    return {"min": min, "last": lambda v: v[-1], "std": statistics.pstdev}[name](known)


def _model_inputs(reads: list[tuple]) -> dict[tuple, list]:
    """The 40 model inputs of every site, statistics and read count scaled within the sample."""
    sites = defaultdict(list)
    for read in reads:
        sites[read[:4]].append(read[4:])
    raw = {}
    for key, rows in sites.items():
        columns = dict(zip(MEASURES, zip(*rows)))
        raw[key] = [_statistic(columns[name.rsplit("_", 1)[0]], name.rsplit("_", 1)[1]) for name in SHORTLIST_STATS] + [len(rows)]
    result = {}
    for sample in {key[0] for key in raw}:
        own = {key: values for key, values in raw.items() if key[0] == sample}
        scales = []
        for column in zip(*own.values()):
            known = [v for v in column if v is not None]
            scales.append((statistics.fmean(known), statistics.pstdev(known)) if known else (0, 0))
        for key, values in own.items():
            scaled = [None if v is None else (v - mean) / dev if dev > 1e-12 else 0.0 for v, (mean, dev) in zip(values, scales)]
            flags = [int(m in key[3][1:-1]) for m in MOTIFS] + [int(key[3][0] == b) for b in BASES] + [int(key[3][-1] == b) for b in BASES]
            result[key] = [key[2], *scaled, *flags]
    return result


def _close(a: list, b: list) -> bool:
    return len(a) == len(b) and all(x == y or None not in (x, y) and abs(x - y) < 1e-6 * max(1, abs(x)) for x, y in zip(a, b))


def test_model_inputs_of_benchmark_sites(spark, sf001):
    expected = _model_inputs(_reads(spark, sf001, format="gzip"))
    got = {tuple(r[k] for k in SITE_KEYS): [r[c] for c in MODEL_INPUTS] for r in features.site_model_features(spark, sf001).collect()}
    assert got.keys() == expected.keys() and all(_close(got[key], expected[key]) for key in got)


def test_ingested_reads_and_reported_rejects(spark, sf001, scratch):
    expected = _reads(spark, sf001, format="gzip")
    got = ingest.ingest_reads(spark, sf001, f"{scratch}/rejects").orderBy("sample", "read_idx").collect()
    assert [(*[r[k] for k in SITE_KEYS], *[r[m] for m in MEASURES]) for r in got] == expected
    bad = [r for r in tables.lines_of_samples(spark, sf001, format="gzip").collect() if _brute(r.line)[0]]
    rejects = spark.read.schema("file_path string, line_no long, line string, reason string, sample string").parquet(f"{scratch}/rejects")
    assert sorted((r.file_path, r.line_no, r.line, r.reason) for r in rejects.collect()) == sorted((r.file_path, r.line_no, r.line, _brute(r.line)[0]) for r in bad)


def test_training_reads_carry_the_labels_of_their_positions(spark, sf001):
    known = _labels(spark, sf001)
    expected = [(*read[1:4], *known.get(read[1:3], (None, None))) for read in _reads(spark, sf001, role="train")]
    got = ingest.ingest_labelled_reads(spark, sf001).orderBy("read_idx").collect()
    assert [(r.transcript_id, r.transcript_position, r.kmer, r.gene_id, r.label) for r in got] == expected


def test_labelled_sites_need_a_gene_and_reads(spark, scratch):
    # Made-up reads and labels: two kmers at one position, a repeated label, an empty gene, a label without reads.
    reads = [("s", "T1", 5, "AAGACCA"), ("s", "T1", 5, "CAGACCA"), ("s", "T1", 6, "AAGACCA"), ("s", "T1", 7, "AAGACCA"), ("r", "T1", 5, "AAGACCA")]
    schema = "sample string, transcript_id string, transcript_position long, kmer string, read_idx long, " + ", ".join(f"{m} double" for m in MEASURES)
    spark.createDataFrame([(*r, i, *[float(i)] * 9) for i, r in enumerate(reads)], schema).write.parquet(f"{scratch}/site_reads.parquet")
    known = [("G", "T1", 5, 1), ("G", "T1", 5, 1), ("", "T1", 6, 0), (None, "T1", 7, 0), ("G", "T9", 5, 0)]
    spark.createDataFrame(known, "gene_id string, transcript_id string, transcript_position long, label int").write.parquet(f"{scratch}/label_info.parquet")
    got = labels.label_sites(spark, scratch).collect()
    assert sorted((*[r[k] for k in SITE_KEYS], r.gene_id, r.label) for r in got) == sorted((*r, "G", 1) for r in reads if r[2] == 5)


@pytest.fixture(scope="module")
def stored(spark, sf01, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "sites")
    return path, model.train_site_model(spark, sf01, path).collect()


def test_training_job_stores_what_it_scores_with(spark, sf01, stored):
    path, rows = stored
    known = _labels(spark, sf01)
    sites = {read[:4] for read in _reads(spark, sf01, role="train")}
    usable = {key: known[key[1:3]][1] for key in sites if known.get(key[1:3], (None,))[0]}
    assert {tuple(r[k] for k in SITE_KEYS): r.label for r in rows} == usable and len(rows) == len(usable)
    again = mdl.score(mdl.load_model(path), features.training_features(spark, sf01), keep=SITE_KEYS)
    scores = {tuple(r[k] for k in SITE_KEYS): r.score for r in again.collect()}
    assert all(abs(scores[tuple(r[k] for k in SITE_KEYS)] - r.score) < 1e-9 for r in rows)
    assert len(set(scores.values())) > 1


def test_every_benchmark_site_is_scored_once_and_written_in_order(spark, sf01, stored, scratch):
    scores = scoring.predict_datasets(spark, sf01, scratch, stored[0])
    got = {tuple(r[k] for k in SITE_KEYS): r.score for r in scores.collect()}
    assert got.keys() == {read[:4] for read in _reads(spark, sf01, format="gzip")} and scores.count() == len(got)
    written = sinks.read_scores_csv(spark, f"{scratch}/scores").where("sample = 'set1'").withColumn("file", F.input_file_name())
    rows = sorted(written.withColumn("place", F.monotonically_increasing_id()).collect(), key=lambda r: (r.file, r.place))
    expected = [(key[1], key[2], got[key]) for key in sorted(got) if key[0] == "set1"]
    assert [(r.transcript_id, r.transcript_position) for r in rows] == [e[:2] for e in expected]
    assert all(abs(r.score - e[2]) < 1e-9 for r, e in zip(rows, expected))


def test_a_score_depends_on_the_inputs_of_its_site_alone(spark, sf01, stored):
    rows = features.site_model_features(spark, sf01)
    fitted = mdl.load_model(stored[0])
    some = rows.where("transcript_position % 3 = 0")
    moved = rows.withColumn("transcript_id", F.lit("other"))
    whole = {(r.sample, r.transcript_position, r.kmer, round(r.score, 12)) for r in mdl.score(fitted, rows, keep=SITE_KEYS).collect()}
    for changed in (some, moved):
        assert {(r.sample, r.transcript_position, r.kmer, round(r.score, 12)) for r in mdl.score(fitted, changed, keep=SITE_KEYS).collect()} <= whole
