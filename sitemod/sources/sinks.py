"""Writers for staged reads, feature rows and scores, and their read-back readers.

Every table is written partitioned by ``sample`` with dynamic partition
overwrite: writing some samples again replaces exactly their folders and
leaves the others untouched, and a rerun never appends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitemod.schema import READS_SCHEMA, SCORE_COLUMNS


# Text survives a round trip only if outer spaces are kept and null is told apart from empty.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def write_by_sample(df: DataFrame, path: str, fmt: str = "parquet", samples: list[str] | None = None, **options: str) -> None:
    """Write ``df`` partitioned by sample, replacing only the samples present in ``df``.

    ``samples`` names further ones to replace: where ``df`` has no rows of them, their old rows
    give way to an empty part.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy("sample")
        .format(fmt)
        .save(path)
    )
    if samples:
        filled = {row["sample"] for row in df.select("sample").distinct().collect()}
        escape = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
        nothing = df.sparkSession.createDataFrame([], df.drop("sample").schema)
        for sample in sorted(set(samples) - filled):
            nothing.write.mode("overwrite").options(**options).format(fmt).save(f"{path}/sample={escape(sample)}")


def read_by_sample(spark: SparkSession, path: str, schema: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Read a sample-partitioned table; ``sample`` comes from the folder names.

    The schema is given so a sample name is never re-typed by partition
    inference.
    """
    cols = [f.split(" ")[0] for f in schema.split(", ")]
    return spark.read.format(fmt).schema(schema).options(**options).load(path).select(*cols)


def write_staged_reads(reads: DataFrame, path: str, samples: list[str] | None = None) -> None:
    write_by_sample(reads, path, samples=samples)


def read_staged_reads(spark: SparkSession, path: str) -> DataFrame:
    return read_by_sample(spark, path, READS_SCHEMA)


def write_scores_csv(scores: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Scores as CSV, one folder per sample: header transcript_id,transcript_position,score, no index.

    Rows are range-partitioned and sorted by (sample, transcript_id, numeric
    position, kmer), so each sample folder holds part files whose
    concatenation, in name order, is the sample's scores in output order.
    No task ever holds more than its range.
    """
    order = order or ["sample", "transcript_id", "transcript_position", "kmer"]
    sortable = [c for c in order if c in scores.columns]
    ranged = scores.repartitionByRange(*sortable).sortWithinPartitions(*sortable)
    write_by_sample(ranged.select("sample", *SCORE_COLUMNS), path, fmt="csv", **CSV_OPTIONS)


def read_scores_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back score CSVs written by :func:`write_scores_csv`, parsing the numbers."""
    schema = "transcript_id string, transcript_position bigint, score double, sample string"
    df = read_by_sample(spark, path, schema, fmt="csv", **CSV_OPTIONS)
    return df.select("sample", "transcript_id", "transcript_position", "score")
