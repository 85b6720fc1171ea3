"""Whole jobs that start from files: each takes paths alone and needs no tables folder."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.plans import features as fplans
from sitemod.plans import ingest, scoring
from sitemod.schema import SITE_KEYS
from sitemod.sources import labels as label_files
from sitemod.sources import signals, sinks, staged


def train_from_files(spark: SparkSession, signal_paths: str | list[str], label_paths: str | list[str], model_path: str,
                     rejects_path: str) -> None:
    """Train on signal files and label CSVs and store the model at ``model_path``, replacing an older one."""
    parsed = signals.parse_signal_lines(signals.read_signal_files(spark, signal_paths), keep=True)
    ingest.report_rejects(parsed.rejects, rejects_path)
    sites = fplans.keep(fplans.labelled_sites(parsed.reads, label_files.read_label_csv(spark, label_paths)))
    mdl.save_model(mdl.train_classifier(fplans.keep(fplans.scaled_training_rows(sites).drop("gene_id"))), model_path)


def predict_files(spark: SparkSession, signal_paths: str | list[str], model_path: str, out_path: str) -> DataFrame:
    """Score every site of dataset files with the stored model; each file is a dataset, named after it.

    Writes score CSVs per dataset to ``out_path/scores`` and rejected lines to ``out_path/_rejects``.
    """
    return scoring.predict_lines(signals.read_signal_files(spark, signal_paths), mdl.load_model(model_path), out_path)


def featurize_folders(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Turn every ``root/data/<sample>/*.json`` into stored reads and stored feature rows per sample.

    A sample's files continue each other in the order of their names. Rejected lines go to
    ``out_path/_rejects``. Running again replaces the rows of every sample found, also of one
    that now yields none.
    """
    paths = f"{root.rstrip('/')}/data/*/*.json"
    # From the listing of the files, so that a sample whose files are empty is found too.
    found = sorted({unquote(path.split("/")[-2]) for path in spark.read.text(paths).inputFiles()})
    lines = signals.read_signal_files(spark, paths, signals.sample_from_folder(F.col("file_path")))
    reads = ingest.stage_lines(spark, lines, f"{out_path}/reads", f"{out_path}/_rejects", found)
    features = fplans.keep(fplans.sample_model_features(reads))
    sinks.write_by_sample(features, f"{out_path}/features", samples=found)
    return scoring.read_features(spark, f"{out_path}/features", features).where(F.col("sample").isin(found))


def score_feature_files(spark: SparkSession, features_path: str, model_path: str, out_path: str) -> DataFrame:
    """Score stored ``<sample>_<suffix>.parquet`` feature files as they are, without the reads.

    Columns are taken by name and nothing is scaled again. Score CSVs per sample go to ``out_path``.
    """
    features = staged.read_flat_features(spark, features_path)
    scores = fplans.keep(mdl.score(mdl.load_model(model_path), features, keep=SITE_KEYS))
    sinks.write_scores_csv(scores, out_path)
    return scores
