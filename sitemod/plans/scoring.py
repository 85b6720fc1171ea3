"""Scoring jobs: benchmark datasets and staged study samples in, score files out."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.plans import features as fplans
from sitemod.plans import ingest
from sitemod.plans.model import stored_site_model
from sitemod.schema import FORMAT_GZIP, FORMAT_JSON, FORMAT_PARQUET, ROLE_STUDY, SITE_KEYS
from sitemod.session import work_dir
from sitemod.sources import signals, sinks, tables


def predict_datasets(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Whole scoring job for the gzipped benchmark datasets, all in one job.

    Rejects malformed and bad lines, builds each dataset's scaled model
    inputs, loads the stored model once and writes one scores CSV folder per
    dataset (header transcript_id,transcript_position,score; rows ascending
    by transcript, numeric position, kmer).  Returns the scores.
    """
    out_path = out_path or work_dir(spark, "dataset-scores")
    model = stored_site_model(spark, tables_dir, model_path)
    return predict_lines(tables.lines_of_samples(spark, tables_dir, format=FORMAT_GZIP), model, out_path)


def predict_lines(lines: DataFrame, model: PipelineModel, out_path: str) -> DataFrame:
    """Score the signal lines of datasets, writing scores and rejected lines under ``out_path``."""
    parsed = signals.parse_signal_lines(lines, keep=True)
    ingest.report_rejects(parsed.rejects, f"{out_path}/_rejects")
    scores = fplans.keep(mdl.score(model, fplans.dataset_model_features(parsed.reads), keep=SITE_KEYS))
    sinks.write_scores_csv(scores, f"{out_path}/scores")
    return scores


def score_reads(model, reads: DataFrame, features_path: str | None = None) -> DataFrame:
    """Per-sample features of staged reads scored by ``model``.

    Read count reaches the model raw, as the per-sample features define it.
    With ``features_path`` the feature rows are also written there,
    partitioned by sample.
    """
    features = fplans.keep(fplans.sample_model_features(reads))
    if features_path:
        sinks.write_by_sample(features, features_path)
    return mdl.score(model, features, keep=SITE_KEYS)


def score_samples(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                     model_path: str | None = None) -> DataFrame:
    """Whole scoring job for staged samples: one scores CSV folder per sample."""
    out_path = out_path or work_dir(spark, "sample-scores")
    model = stored_site_model(spark, tables_dir, model_path)
    scores = fplans.keep(score_reads(model, tables.site_reads(spark, tables_dir)))
    sinks.write_scores_csv(scores, f"{out_path}/scores")
    return scores


def study_reads(spark: SparkSession, tables_dir: str, staged_path: str) -> DataFrame:
    """Reads of every study sample: raw folders staged to ``staged_path``, plus staged reads."""
    raw = ingest.folder_samples(tables.lines_of_samples(spark, tables_dir, role=ROLE_STUDY, format=FORMAT_JSON))
    staged_raw = ingest.stage_lines(spark, raw, staged_path, f"{staged_path}/_rejects")
    staged = tables.reads_of_samples(spark, tables_dir, role=ROLE_STUDY, format=FORMAT_PARQUET)
    return staged_raw.unionByName(staged)


def score_study_end_to_end(spark: SparkSession, tables_dir: str, out_path: str | None = None,
                           model_path: str | None = None) -> DataFrame:
    """Score every cell-line sample from raw folders and staged reads in one job.

    Raw samples are staged per sample (rejects reported), then all study
    samples are featurised together (features written per sample), scored
    with the stored model and written as one scores CSV folder per sample.
    A sample's rows depend only on its own reads.
    """
    out_path = out_path or work_dir(spark, "study")
    model = stored_site_model(spark, tables_dir, model_path)
    reads = study_reads(spark, tables_dir, f"{out_path}/staged")
    scores = fplans.keep(score_reads(model, reads, features_path=f"{out_path}/features"))
    sinks.write_scores_csv(scores, f"{out_path}/scores")
    return scores


def compare_cell_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell line and site: samples scoring the site, and mean, min and max score.

    The sample sheet side is one row per sample, so its broadcast is bounded.
    """
    scores = score_study_end_to_end(spark, tables_dir)
    lines = tables.sample_sheet(spark, tables_dir).select("sample", "cell_line")
    joined = scores.join(F.broadcast(lines), "sample", "inner")
    return joined.groupBy("cell_line", "transcript_id", "transcript_position", "kmer").agg(
        # A sample scores each site once, so its rows per site are its samples.
        F.count(F.lit(1)).alias("n_samples"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


DRACH_PATTERN = "[AGT][GA]AC[ACT]"


def site_motif(kmer: str = "kmer"):
    """The first DRACH motif in the kmer's middle letters, or null when there is none."""
    k = F.col(kmer)
    mid = F.when(F.length(k) >= 2, k.substr(F.lit(2), F.length(k) - 2)).otherwise(F.lit(""))
    found = F.regexp_extract(mid, DRACH_PATTERN, 0)
    return F.when(found != "", found)


def motif_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell line and DRACH motif of the site: scored sites and their mean, min and max score.

    Shows which sequence contexts carry modification in each cell line.  Sites
    whose middle letters hold no DRACH motif form the row with a null motif.
    One grouped aggregate over the study scores; the sample sheet side is
    bounded by the number of samples.
    """
    scores = score_study_end_to_end(spark, tables_dir)
    lines = tables.sample_sheet(spark, tables_dir).select("sample", "cell_line")
    joined = scores.join(F.broadcast(lines), "sample", "inner").withColumn("motif", site_motif())
    return joined.groupBy("cell_line", "motif").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.avg("score").alias("mean_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )


def featurize_staged(spark: SparkSession, reads: DataFrame, out_path: str) -> DataFrame:
    """Per-sample feature rows of staged reads, written partitioned by sample and read back."""
    features = fplans.sample_model_features(reads)
    sinks.write_by_sample(features, out_path)
    return read_features(spark, out_path, features)


def read_features(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read back sample-partitioned feature rows with the types of ``like``."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema.fields)
    return sinks.read_by_sample(spark, path, schema)


def sink_features_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the staged samples' feature rows partitioned by sample and read them back."""
    return featurize_staged(spark, tables.site_reads(spark, tables_dir), work_dir(spark, "features"))
