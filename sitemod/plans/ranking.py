"""How much each candidate input is worth to the site classifier, on genes it has not seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators import features as feat
from sitemod.operators import labels as lab
from sitemod.operators import model as mdl
from sitemod.operators.distributions import ranking_quality
from sitemod.operators.ordering import number_rows
from sitemod.plans import features as fplans
from sitemod.plans.model import gene_folds, usable_folds
from sitemod.schema import MODEL_INPUTS, ROLE_TRAIN, SEQUENCE_FLAGS, SITE_KEYS, SITE_VALUES
from sitemod.session import work_dir
from sitemod.sources import signals, tables

#: Everything known of a site: its position, all statistics, the read count and the sequence flags.
CANDIDATES = ["transcript_position", *SITE_VALUES, *SEQUENCE_FLAGS]

#: Stands for the sites as they are, with no input shuffled.
UNTOUCHED = ""


def shuffled_areas(model: PipelineModel, sites: DataFrame, inputs: Sequence[str], seed: int = 42) -> dict[str, float]:
    """ROC AUC of the labelled ``sites`` after one input's values were shuffled among them, for every input.

    ``UNTOUCHED`` has the area before. Sites are put in a random order that depends on the seed
    alone, and each takes the shuffled value from the one before it, the first from the last. Every
    site is scored once for each input, all in one job.
    """
    drawn = sites.withColumn("__draw", F.xxhash64(*SITE_KEYS, F.lit(seed)))
    placed = fplans.keep(number_rows(drawn, ["__draw", *SITE_KEYS], "__place"))
    givers = placed.select((F.col("__place") % placed.count() + 1).alias("__place"), F.struct(*inputs).alias("__giver"))
    names = F.array(*[F.lit(name) for name in [UNTOUCHED, *inputs]])
    variants = placed.join(givers, "__place").withColumn("__input", F.explode(names))
    moved = variants.select("__input", "label", *[
        F.when(F.col("__input") == c, F.col("__giver")[c]).otherwise(F.col(c)).alias(c) for c in inputs
    ])
    areas = ranking_quality(mdl.score(model, moved, keep=["__input", "label"]), ["__input"])
    return {r["__input"]: r["roc_auc"] for r in areas.collect()}


def rank_model_inputs(spark: SparkSession, tables_dir: str, k: int = 3, seed: int = 42, out_path: str | None = None) -> DataFrame:
    """Rank all candidate inputs by the ROC AUC that a model of all of them loses without each.

    Genes are held out in ``k`` folds; those whose training or test sites hold one class are left
    out, and without any other the job fails. An input's loss is the mean over the folds of the
    area before less the area after its values were shuffled. Writes the areas before to
    ``out_path/folds``. Inputs that carry the same information can stand in for each other, so
    each of them may lose little.
    """
    out_path = out_path or work_dir(spark, "input-ranks")
    reads = signals.parse_signal_lines(tables.lines_of_samples(spark, tables_dir, role=ROLE_TRAIN)).reads
    labelled = lab.label_sites(feat.site_feature_columns(reads), tables.label_info(spark, tables_dir))
    sites = fplans.keep(gene_folds(labelled, k))
    areas = {}
    for fold in usable_folds(sites):
        train_part, test_part = sites.where(F.col("fold") != fold), sites.where(F.col("fold") == fold)
        model = mdl.train_classifier(fplans.weighted_training_rows(train_part, SITE_VALUES), inputs=CANDIDATES)
        areas[fold] = shuffled_areas(model, fplans.weighted_training_rows(test_part, SITE_VALUES, train_part), CANDIDATES, seed)
    before = [(fold, found[UNTOUCHED]) for fold, found in areas.items()]
    spark.createDataFrame(before, "fold int, auc double").write.parquet(f"{out_path}/folds")
    losses = {c: sum(found[UNTOUCHED] - found[c] for found in areas.values()) / len(areas) for c in CANDIDATES}
    ranked = sorted(CANDIDATES, key=lambda c: (-losses[c], c))
    rows = [(c, losses[c], place, c in MODEL_INPUTS) for place, c in enumerate(ranked, 1)]
    return spark.createDataFrame(rows, "input string, auc_loss double, input_rank int, shortlisted boolean")
