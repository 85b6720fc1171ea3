"""Label CSV files whose column order varies from file to file.

Spark's CSV reader takes one header for all files and then binds columns by
position, which would mix columns up across files.  Instead every file is read
without a header; each file's own header row is recognised by its content
(it holds the label column names), and fields are picked by their place in
that header.  The header table has one row per file, so broadcasting it is
bounded by the file listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitemod.operators.labels import project_label_columns
from sitemod.schema import LABEL_COLUMNS


def read_label_csv(spark: SparkSession, paths: str | list[str], columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Label rows from CSV files with a header, columns bound by header name.

    Output: gene_id (empty text as null), transcript_id, transcript_position
    bigint, label int; repeated rows are kept.  A file without a header row
    naming every column fails the job.
    """
    raw = spark.read.option("header", "false").csv(paths)
    fields = F.array(*[F.col(c) for c in raw.columns])
    names = F.array(*[F.lit(c) for c in columns])
    rows = raw.select(F.col("_metadata.file_path").alias("_file"), fields.alias("_fields"))
    is_header = F.size(F.array_intersect(F.col("_fields"), names)) == len(columns)
    headers = rows.where(is_header).groupBy("_file").agg(F.first("_fields").alias("_header"))
    data = rows.where(~is_header).join(F.broadcast(headers), "_file", "left")
    missing = F.raise_error(F.concat(F.lit("label file without a header row: "), F.col("_file")))
    picked = []
    for c in columns:
        pos = F.when(F.col("_header").isNull(), missing).otherwise(F.array_position(F.col("_header"), c).cast("int"))
        picked.append(F.element_at(F.col("_fields"), pos).alias(c))
    checked = data.select(*picked)
    typed = checked.select(
        F.col("gene_id"),
        F.col("transcript_id"),
        F.col("transcript_position").try_cast("bigint").alias("transcript_position"),
        F.col("label").try_cast("int").alias("label"),
    )
    return project_label_columns(typed)
