"""Model jobs: fit, store, load and apply the site classifier, and evaluate it by gene.

Fitting is an iterative MLlib job over the training rows; only the fitted
model object reaches the driver.  Training jobs always fit on what the tables
hold now.  Scoring jobs take the folder of a stored model; without one they use
that of the tables folder under the checkpoint root, and train it if there is none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators import model as mdl
from sitemod.plans import features as fplans
from sitemod.schema import SITE_KEYS
from sitemod.session import checkpoint_root, stable_dir, work_dir


def model_dir(spark: SparkSession, tables_dir: str, kind: str = "site-model") -> str:
    """Fixed model folder for a tables folder, under the checkpoint root."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return stable_dir(spark, f"models/{kind}-{digest}")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training rows of ``tables_dir``, written once for fitting and scoring."""
    checkpoint_root(spark)
    return fplans.training_features(spark, tables_dir).checkpoint()


def _training_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return mdl.score(model, rows, keep=SITE_KEYS + ["label"]).select(*SITE_KEYS, "score", "label")


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the class-weighted boosted-tree classifier; in-sample score of every training site."""
    rows = training_rows(spark, tables_dir)
    return _training_scores(mdl.train_classifier(rows), rows)


def save_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Fit, write the model folder (replacing an older one), load it back, score the training sites."""
    path = path or model_dir(spark, tables_dir, "saved-model")
    rows = training_rows(spark, tables_dir)
    mdl.save_model(mdl.train_classifier(rows), path)
    return _training_scores(mdl.load_model(path), rows).select(*SITE_KEYS, "score")


def stored_site_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> PipelineModel:
    """The model stored at ``model_path``, or else that of ``tables_dir``, trained if there is none."""
    path = model_path or model_dir(spark, tables_dir)
    if not model_path and not mdl.model_exists(spark, path):
        train_site_model(spark, tables_dir)
    return mdl.load_model(path)


def load_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the model folder written by :func:`save_model` and score every benchmark site."""
    path = model_dir(spark, tables_dir, "saved-model")
    if not mdl.model_exists(spark, path):
        save_model(spark, tables_dir, path)
    return mdl.score(mdl.load_model(path), fplans.site_model_features(spark, tables_dir), keep=SITE_KEYS)


def score_sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-1 probability of every benchmark site from the fitted classifier, no threshold."""
    model = mdl.train_classifier(training_rows(spark, tables_dir))
    return mdl.score(model, fplans.site_model_features(spark, tables_dir), keep=SITE_KEYS)


def train_site_model(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Whole training job: signal lines and labels in, stored classifier out.

    Rejects malformed lines, binds labels by name, drops sites without a
    usable label, standardises over the labelled training sites, weights
    positives by the class ratio, fits, and saves the model folder.  Returns
    each training site's label and its score from the stored model.
    """
    path = path or model_dir(spark, tables_dir)
    rows = training_rows(spark, tables_dir)
    mdl.save_model(mdl.train_classifier(rows), path)
    return _training_scores(mdl.load_model(path), rows)


def gene_folds(sites: DataFrame, k: int, seed: int = 42) -> DataFrame:
    """Assign whole genes to k folds by a hash of the gene id."""
    return sites.withColumn("fold", F.pmod(F.xxhash64(F.col("gene_id"), F.lit(seed)), F.lit(k)).cast("int"))


def heldout_gene_evaluation(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Group k-fold evaluation with whole genes held out: ROC AUC of each fold.

    For each fold the scaling is fitted on the training part only and applied
    to both parts, the classifier is fitted on the training part, and the
    fold's sites are scored.  Folds run one after another; each is a
    distributed fit and evaluation.
    """
    sites = fplans.keep(gene_folds(fplans.labelled_training_sites(spark, tables_dir), k))
    rows = []
    for fold in range(k):
        train_rows, test_rows = fold_rows(sites, fold)
        auc = heldout_area(train_rows, test_rows)
        counts = test_rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("gene_id").alias("g")).first()
        rows.append((fold, train_rows.count(), counts["n"], counts["g"], auc))
    schema = "fold int, n_train_sites bigint, n_test_sites bigint, n_test_genes bigint, auc double"
    return spark.createDataFrame(rows, schema)


def fold_rows(sites: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of one fold, both scaled over the training part."""
    train_part = sites.where(F.col("fold") != fold)
    test_part = sites.where(F.col("fold") == fold)
    return (
        fplans.keep(fplans.scaled_training_rows(train_part)),
        fplans.keep(fplans.scaled_training_rows(test_part, fit_on=train_part)),
    )


def usable_folds(sites: DataFrame) -> list[int]:
    """Folds with both classes among their training and their test sites; fails if there is none."""
    classes = {r["fold"]: (r["pos"], r["neg"]) for r in sites.groupBy("fold").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")).collect()}
    whole = [sum(c) for c in zip(*classes.values())]
    usable = [f for f, own in sorted(classes.items()) if min(own) > 0 and all(t > o for t, o in zip(whole, own))]
    if not usable:
        raise ValueError("no fold of genes has both classes among its training and its test sites")
    return usable


def heldout_area(train_rows: DataFrame, test_rows: DataFrame, **settings) -> float:
    model = mdl.train_classifier(train_rows, **settings)
    return float(mdl.area_under_roc(mdl.score(model, test_rows, keep=["label"])))


#: Settings to choose from; the classifier's own are among them.
TREE_COUNTS = (10, 30)
LEARNING_RATES = (0.1, 0.2)


def tune_classifier(spark: SparkSession, tables_dir: str, k: int = 3, tree_counts: Sequence[int] = TREE_COUNTS,
                    learning_rates: Sequence[float] = LEARNING_RATES, depths: Sequence[int] = (mdl.GBT_SETTINGS["maxDepth"],),
                    parallelism: int = 4, out_path: str | None = None) -> DataFrame:
    """Choose tree count, depth and learning rate by ROC AUC on held-out genes, then train and store the choice.

    Every setting sees the same folds; those whose training or test sites hold one class are left
    out. ``parallelism`` fits run at a time. Writes every setting's AUC per fold to
    ``out_path/folds`` and the model trained on all sites to ``out_path/model``. Of equally good
    settings the one with fewer, shallower trees and the lower rate is chosen.
    """
    out_path = out_path or work_dir(spark, "tuned-model")
    sites = fplans.keep(gene_folds(fplans.labelled_training_sites(spark, tables_dir), k))
    all_rows = fplans.keep(fplans.scaled_training_rows(sites))
    usable = usable_folds(sites)
    folds = {fold: fold_rows(sites, fold) for fold in usable}
    settings = [dict(maxIter=n, maxDepth=d, stepSize=r) for n, d, r in product(tree_counts, depths, learning_rates)]
    tasks = [(setting, fold) for setting in settings for fold in usable]
    with ThreadPoolExecutor(parallelism) as pool:
        areas = list(pool.map(inheritable_thread_target(spark)(lambda t: heldout_area(*folds[t[1]], **t[0])), tasks))
    schema = "tree_count int, max_depth int, learning_rate double, fold int, auc double"
    per_fold = [(*setting.values(), fold, auc) for (setting, fold), auc in zip(tasks, areas)]
    spark.createDataFrame(per_fold, schema).write.parquet(f"{out_path}/folds")
    means = [sum(areas[i * len(usable):(i + 1) * len(usable)]) / len(usable) for i in range(len(settings))]
    best = means.index(max(means))
    mdl.save_model(mdl.train_classifier(all_rows, **settings[best]), f"{out_path}/model")
    rows = [
        (*setting.values(), means[i], min(areas[i * len(usable):(i + 1) * len(usable)]), i == best)
        for i, setting in enumerate(settings)
    ]
    return spark.createDataFrame(rows, "tree_count int, max_depth int, learning_rate double, mean_auc double, min_auc double, chosen boolean")
