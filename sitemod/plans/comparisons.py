"""Comparisons of samples, replicates, cell lines, genes and models over the study samples.

A study has few samples, replicates and cell lines, so pairs of them are formed within one site's
row of values: no table is joined with itself, and a site's row is bounded by the sample sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.functions.measures import missing_as_null, population_deviation
from sitemod.operators import model as mdl
from sitemod.operators.distributions import compare_distributions, compare_each_pair, ranking_quality
from sitemod.operators.labels import project_label_columns, usable_labels
from sitemod.operators.levels import signal_levels
from sitemod.operators.projection import sample_plane
from sitemod.operators.significance import add_significance, scaled_distance
from sitemod.plans import features as fplans
from sitemod.plans import scoring
from sitemod.plans.model import stored_site_model
from sitemod.schema import LABEL_JOIN_KEYS, MODEL_INPUTS, READ_COUNT, SITE_KEYS
from sitemod.session import work_dir
from sitemod.sources import sinks, tables

SITE = ["transcript_id", "transcript_position", "kmer"]


def pairs_within(values: Column) -> Column:
    """Every pair (a, b) of an array's elements, a before b in ascending order."""
    ordered = F.array_sort(values)
    return F.flatten(
        F.transform(
            ordered,
            lambda a, i: F.transform(F.slice(ordered, i + 2, F.size(ordered)), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )


def sheet_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sample, cell_line and replicate of every sample that belongs to a cell line."""
    return tables.sample_sheet(spark, tables_dir).where("cell_line IS NOT NULL").select("sample", "cell_line", "replicate")


def replicate_scores(scores: DataFrame, sheet: DataFrame) -> DataFrame:
    """Mean score of each replicate at every site over its samples that have the site."""
    named = scores.join(F.broadcast(sheet.where("replicate IS NOT NULL")), "sample")
    return named.groupBy("cell_line", "replicate", *SITE).agg(F.avg("score").alias("score"))


def agreement_of_replicates(scores: DataFrame) -> DataFrame:
    """Correlation of replicate scores over the sites that both replicates of a cell line have."""
    present = scores.groupBy("cell_line").agg(F.collect_set("replicate").alias("replicates"))
    all_pairs = present.select("cell_line", F.inline(pairs_within(F.col("replicates")))).select(
        "cell_line", F.col("a").alias("replicate_a"), F.col("b").alias("replicate_b")
    )
    at_site = scores.groupBy("cell_line", *SITE).agg(F.collect_list(F.struct("replicate", "score")).alias("scores"))
    shared = at_site.select("cell_line", F.inline(pairs_within(F.col("scores")))).select(
        "cell_line", F.col("a.replicate").alias("replicate_a"), F.col("b.replicate").alias("replicate_b"),
        F.col("a.score").alias("x"), F.col("b.score").alias("y"),
    )
    x, y = F.col("x"), F.col("y")
    spread = population_deviation(x) * population_deviation(y)
    # Rounding may carry a perfect correlation just past 1.
    correlation = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop("x", "y"), spread)))
    found = shared.groupBy("cell_line", "replicate_a", "replicate_b").agg(
        F.count(F.lit(1)).alias("n_sites"), F.when(spread > 0, correlation).alias("correlation")
    )
    keys = ["cell_line", "replicate_a", "replicate_b"]
    return all_pairs.join(found, keys, "left").select(*keys, F.coalesce("n_sites", F.lit(0)).alias("n_sites"), "correlation")


def replicate_score_agreement(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per cell line and pair of its replicates, how well their site scores agree."""
    scores = scoring.score_study_end_to_end(spark, tables_dir, model_path=model_path)
    return agreement_of_replicates(fplans.keep(replicate_scores(scores, sheet_of_lines(spark, tables_dir))))


def shift_between_lines(scores: DataFrame) -> DataFrame:
    """Per site and pair of cell lines: difference of the mean replicate scores and its t statistic."""
    score = F.col("score")
    per_line = scores.groupBy("cell_line", *SITE).agg(
        F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean"),
        (F.count(F.lit(1)) * F.pow(population_deviation(score), 2)).alias("squares"),
    )
    at_site = per_line.groupBy(*SITE).agg(F.collect_list(F.struct("cell_line", "n", "mean", "squares")).alias("lines"))
    pairs = at_site.select(*SITE, F.inline(pairs_within(F.col("lines"))))
    n_a, n_b, shift = F.col("a.n"), F.col("b.n"), F.col("b.mean") - F.col("a.mean")
    variance = F.try_divide(F.col("a.squares") + F.col("b.squares"), n_a + n_b - 2)
    return pairs.select(
        F.col("a.cell_line").alias("line_a"), F.col("b.cell_line").alias("line_b"), *SITE,
        n_a.alias("n_a"), n_b.alias("n_b"), F.col("a.mean").alias("mean_a"), F.col("b.mean").alias("mean_b"),
        shift.alias("shift"), F.try_divide(shift, F.sqrt(variance * (1 / n_a + 1 / n_b))).alias("t_statistic"),
    )


def site_score_shift(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per site and pair of cell lines, how far the mean modification scores differ, tested over replicates."""
    scores = scoring.score_study_end_to_end(spark, tables_dir, model_path=model_path)
    return shift_between_lines(replicate_scores(scores, sheet_of_lines(spark, tables_dir)))


def signal_shift(reads: DataFrame, lines: list[str], measure: str = "mean_c") -> DataFrame:
    """Per site and pair of ``lines``: how far the distributions of a raw measure differ.

    ``reads`` carry their ``cell_line``. Equal values are counted first, for all lines in one row,
    so the work grows with a site's distinct values, not with its depth or the pairs of lines.
    """
    # With a single line there is no pair; a nameless one without reads stands in for the other.
    lines = [*sorted(lines), *[None] * (2 - len(lines))]
    counts = [f"n_{i}" for i in range(len(lines))]
    values = (
        reads.select("cell_line", *SITE, missing_as_null(measure).alias("value")).where("value IS NOT NULL")
        .groupBy(*SITE, "value").agg(*[F.count_if(F.col("cell_line") == F.lit(line)).alias(n) for line, n in zip(lines, counts)])
    )
    names = F.array(*[F.lit(line).cast("string") for line in lines])
    return compare_each_pair(values, SITE, counts, bands_per_unit=10).select(
        names[F.col("a")].alias("line_a"), names[F.col("b")].alias("line_b"), *SITE, "n_a", "n_b", "mean_a", "mean_b", "distance"
    )


def _study_reads_of_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    reads = scoring.study_reads(spark, tables_dir, work_dir(spark, "study-reads"))
    return reads.join(F.broadcast(sheet_of_lines(spark, tables_dir)), "sample")


def site_signal_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and pair of cell lines, how far the raw central signal of their reads differs."""
    sheet = sheet_of_lines(spark, tables_dir).select("cell_line").distinct()
    lines = sorted(r["cell_line"] for r in sheet.collect())
    return signal_shift(_study_reads_of_lines(spark, tables_dir), lines)


def significant_signal_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sites' signal differs significantly between two cell lines, given how many sites are tested."""
    shifts = fplans.keep(site_signal_shift(spark, tables_dir))
    tested = add_significance(shifts, ["line_a", "line_b"], scaled_distance(F.col("distance"), F.col("n_a"), F.col("n_b")))
    return tested.select("line_a", "line_b", *SITE, "distance", "p_value", "q_value")


def signal_state_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, two levels of the central signal and each cell line's share of reads at the higher one."""
    return signal_levels(_study_reads_of_lines(spark, tables_dir), SITE, "cell_line", "mean_c")


def study_sample_map(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The study samples on a plane by their site scores; samples that score alike lie together."""
    scores = scoring.score_study_end_to_end(spark, tables_dir, model_path=model_path)
    sheet = tables.sample_sheet(spark, tables_dir).select("sample", "cell_line")
    return sample_plane(scores, SITE).join(F.broadcast(sheet), "sample", "left").select(
        "sample", "cell_line", "n_sites", "x", "y", "x_share", "y_share"
    )


def score_pooled_cell_lines(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Score each cell line's sites from the pooled reads of all its samples.

    The cell line takes the sample's place as the unit of sites and of scaling. Last values follow
    the sample's name, then its file order.
    """
    model = stored_site_model(spark, tables_dir, model_path)
    reads = _study_reads_of_lines(spark, tables_dir)
    samples = reads.groupBy("cell_line", *SITE).agg(F.count_distinct("sample").alias("n_samples"))
    pooled = reads.withColumn("read_idx", F.struct("sample", "read_idx")).withColumn("sample", F.col("cell_line"))
    scored = mdl.score(model, fplans.sample_model_features(pooled), keep=[*SITE_KEYS, READ_COUNT])
    return scored.withColumnRenamed("sample", "cell_line").join(samples, ["cell_line", *SITE]).select(
        "cell_line", *SITE, "n_samples", READ_COUNT, "score"
    )


def modification_of_genes(sites: DataFrame, labels: DataFrame) -> DataFrame:
    """Per cell line and gene: transcripts and sites scored, expected modified sites and highest score.

    A transcript of several genes counts under each; one without a gene is left out.
    """
    genes = project_label_columns(labels).where("gene_id IS NOT NULL").select("gene_id", "transcript_id").distinct()
    per_transcript = sites.groupBy("cell_line", "transcript_id").agg(
        F.count(F.lit(1)).alias("n_sites"), F.sum("mean_score").alias("expected"), F.max("mean_score").alias("highest")
    )
    return per_transcript.join(genes, "transcript_id").groupBy("cell_line", "gene_id").agg(
        F.count(F.lit(1)).alias("n_transcripts"), F.sum("n_sites").alias("n_sites"),
        F.sum("expected").alias("expected_modified"), F.max("highest").alias("max_score"),
    )


def gene_modification_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell line and gene, how many sites were scored and how many are expected to be modified."""
    sites = scoring.compare_cell_lines(spark, tables_dir).where("cell_line IS NOT NULL")
    return modification_of_genes(sites, tables.label_info(spark, tables_dir))


def input_drift(sites: DataFrame, training: DataFrame, samples: list[str]) -> DataFrame:
    """Per sample and model input, the distance of the sample's values from the training values.

    Equal values are counted first; only the counts of the training side go to every sample.
    """
    entries = F.inline(F.array(*[
        F.struct(F.lit(c).alias("input"), F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias("value")) for c in MODEL_INPUTS
    ]))
    n = F.count(F.lit(1))
    own = sites.select("sample", entries).groupBy("sample", "input", "value").agg(n.alias("n_a"), F.lit(0).cast("long").alias("n_b"))
    known = training.select(entries).groupBy("input", "value").agg(F.lit(0).cast("long").alias("n_a"), n.alias("n_b"))
    known = known.withColumn("sample", F.explode(F.array(*[F.lit(s) for s in samples])))
    return compare_distributions(own.unionByName(known), ["sample", "input"], bands_per_unit=1000).select(
        "sample", "input", F.col("n_a").alias("n_sites"), F.col("n_b").alias("n_training_sites"), "distance"
    )


def model_input_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study sample and model input, how far its values stray from those the model was trained on."""
    features = fplans.sample_model_features(scoring.study_reads(spark, tables_dir, work_dir(spark, "study-reads")))
    samples = tables.sample_names(spark, tables_dir, role=scoring.ROLE_STUDY)
    return input_drift(features, fplans.training_features(spark, tables_dir), samples)


def judge_scores(scores: DataFrame, labels: DataFrame, by: list[str]) -> DataFrame:
    """Labelled sites, positives, ROC area and average precision of the scores in every group."""
    known = usable_labels(labels).select(*LABEL_JOIN_KEYS, "label")
    judged = scores.join(known, LABEL_JOIN_KEYS, "left").select(*by, "score", "label")
    counts = judged.groupBy(*by).agg(F.count("label").alias("n_sites"), F.count_if(F.col("label") == 1).alias("n_positive"))
    return counts.join(ranking_quality(judged.where("label IS NOT NULL"), by), by, "left")


def compare_stored_models(spark: SparkSession, tables_dir: str, models_path: str | None = None, out_path: str | None = None) -> DataFrame:
    """Judge a model trained on scaled read counts and one trained on raw counts on the study's known sites.

    Both are stored under ``models_path`` and loaded from there; every site's score is written
    under ``out_path``, one folder per model and sample.
    """
    models_path = models_path or work_dir(spark, "compared-models")
    out_path = out_path or work_dir(spark, "compared-scores")
    sites = fplans.keep(fplans.labelled_training_sites(spark, tables_dir))
    features = fplans.keep(fplans.sample_model_features(scoring.study_reads(spark, tables_dir, f"{out_path}/staged")))
    scores = []
    for name, scale_count in {"scaled_count": True, "raw_count": False}.items():
        rows = fplans.scaled_training_rows(sites, scale_count=scale_count).drop("gene_id")
        mdl.save_model(mdl.train_classifier(rows), f"{models_path}/{name}")
        scored = fplans.keep(mdl.score(mdl.load_model(f"{models_path}/{name}"), features, keep=SITE_KEYS))
        sinks.write_scores_csv(scored, f"{out_path}/{name}")
        scores.append(scored.withColumn("model", F.lit(name)))
    return judge_scores(scores[0].unionByName(scores[1]), tables.label_info(spark, tables_dir), ["model", "sample"])
