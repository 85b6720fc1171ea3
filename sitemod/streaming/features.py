"""Keep the per-site feature table current while reads arrive in any order.

Each micro-batch stores the reads it brought, grouped by site, beside the
stream's checkpoint.  A site's statistics then come from all its stored reads,
and only sites that the batch changed are read, summarised and published.
Stored reads are written once and never rewritten.  ``last`` follows
``read_idx``, so arrival order never matters.

Changed sites are written to the output table under the batch id, and the
current table is the latest version of every site.  A batch that is retried
after a failure replaces its own stored reads and its own versions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitemod.operators import features as feat
from sitemod.operators.statistics import DEEP_SITE_READS, site_statistics
from sitemod.schema import MEASURES, READ_COUNT, READS_SCHEMA, SEQUENCE_FLAGS, SITE_KEYS, STAT_COLUMNS, STATS
from sitemod.streaming.ingest import write_batch

KEYS_SCHEMA = "sample string, transcript_id string, transcript_position bigint, kmer string"
#: ``site`` is a hash of the site key: sites are shuffled and joined by it, as it is short and never null.
STORED_SCHEMA = (
    f"site bigint, {KEYS_SCHEMA}, n bigint, reads array<struct<read_idx: bigint, {', '.join(f'{m}: double' for m in MEASURES)}>>, "
    "batch_id bigint"
)
STATISTICS_SCHEMA = f"{KEYS_SCHEMA}, {', '.join(f'{c} double' for c in STAT_COLUMNS)}, {READ_COUNT} bigint"


def measure_statistics(site: np.ndarray, values: np.ndarray, n_sites: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The six statistics of one measure per site, and which sites have any value of it.

    ``site`` numbers the sites from 0 in ascending order, each site's values being in file order.
    """
    known = ~np.isnan(values)
    site, values = site[known], values[known]
    n = np.bincount(site, minlength=n_sites)
    some = n > 0
    end = np.cumsum(n)[some]
    start, n_some = end - n[some], n[some]
    by_value = np.argsort(values)
    ranked = values[by_value[np.argsort(site[by_value], kind="stable")]]
    with np.errstate(all="ignore"):
        mean = np.bincount(site, weights=values, minlength=n_sites) / n
        std = np.sqrt(np.bincount(site, weights=(values - mean[site]) ** 2, minlength=n_sites) / n)[some]
        found = {
            "mean": mean[some],
            # The two middle values are the same one for an odd count.
            "median": ranked[start + (n_some - 1) // 2] * 0.5 + ranked[start + n_some // 2] * 0.5,
            "min": ranked[start],
            "max": ranked[end - 1],
            "std": np.where(ranked[start] == ranked[end - 1], 0.0, std),
            "last": values[end - 1],
        }
    out = {stat: np.full(n_sites, np.nan) for stat in found}
    for stat, column in found.items():
        out[stat][some] = column
    return out, some


def summarize_stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Statistics of whole sites, one row each, from their reads."""
    for batch in batches:
        lists = batch.column("reads")
        n = lists.value_lengths().to_numpy(zero_copy_only=False)
        # Few enough rows come at once for small numbers, which sort fastest.
        site = np.repeat(np.arange(len(n), dtype=np.uint16 if len(n) < 2**16 else np.int64), n)
        reads = lists.flatten()
        order = np.lexsort((reads.field("read_idx").to_numpy(zero_copy_only=False), site))
        columns = {k: batch.column(k) for k in SITE_KEYS}
        for m in MEASURES:
            values = reads.field(m).to_numpy(zero_copy_only=False)[order]
            found, some = measure_statistics(site, values, len(n))
            columns |= {f"{m}_{s}": pa.array(found[s], mask=~some) for s in STATS}
        columns[READ_COUNT] = pa.array(n.astype("int64"))
        yield pa.RecordBatch.from_pydict({c: columns[c] for c in [*SITE_KEYS, *STAT_COLUMNS, READ_COUNT]})


def stored_site_statistics(stored: DataFrame, deep_reads: int = DEEP_SITE_READS) -> DataFrame:
    """All statistics and the read count of every site in ``stored``, a site's reads being in any number of rows.

    The reads of a site meet in one row, except for sites of more than ``deep_reads`` reads:
    these few are summarised read by read, so that no task has to hold them.
    """
    deep = F.broadcast(stored.groupBy("site").agg(F.sum("n").alias("n")).where(F.col("n") > deep_reads).select("site"))
    rest = stored.join(deep, "site", "left_anti")
    whole = rest.groupBy("site", *SITE_KEYS).agg(F.flatten(F.collect_list("reads")).alias("reads")).drop("site")
    shallow = whole.mapInArrow(summarize_stored, STATISTICS_SCHEMA)
    if deep.isEmpty():
        return shallow
    reads = stored.join(deep, "site", "left_semi").select(*SITE_KEYS, F.inline("reads"))
    return shallow.unionByName(site_statistics(reads, medians_by_counts=True))


def group_by_site(reads: DataFrame) -> DataFrame:
    """One row per site with all its reads, as they are stored."""
    return reads.groupBy(F.xxhash64(*SITE_KEYS).alias("site"), *SITE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.collect_list(F.struct("read_idx", *MEASURES)).alias("reads")
    )


def publish_changed_sites(batch: DataFrame, batch_id: int, stored_path: str, output_path: str) -> None:
    """Store a batch's reads by site, and publish the features of the sites they belong to."""
    write_batch(group_by_site(batch), stored_path, batch_id)
    stored = batch.sparkSession.read.schema(STORED_SCHEMA).parquet(stored_path).where(F.col("batch_id") <= batch_id)
    changed = stored.where(F.col("batch_id") == batch_id).select("site")
    statistics = stored_site_statistics(stored.join(changed, "site", "left_semi"))
    write_batch(feat.site_features_map(feat.with_sequence_flags(statistics)), output_path, batch_id)


def start_site_features(
    spark: SparkSession,
    reads_path: str,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that folds arriving reads into per-site features."""
    reads = (
        spark.readStream.schema(READS_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(reads_path)
    )
    writer = reads.writeStream.foreachBatch(
        lambda df, bid: publish_changed_sites(df, bid, f"{checkpoint_path}/site_reads", output_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_site_features(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest version of every site in the output table (a partial aggregate per site)."""
    schema = (
        "transcript_id string, transcript_position bigint, kmer string, stats map<string,double>, "
        "read_count bigint, flags map<string,int>, sample string, batch_id bigint"
    )
    versions = spark.read.schema(schema).parquet(output_path)
    # All rows have the same names in the same order, so only the values have to be shuffled.
    values = F.struct(F.map_values("stats").alias("stats"), "read_count", F.map_values("flags").alias("flags"))
    latest = versions.groupBy(*SITE_KEYS).agg(F.max_by(values, F.col("batch_id")).alias("v"))
    stats, flags = (F.array(*[F.lit(name) for name in names]) for names in (STAT_COLUMNS, SEQUENCE_FLAGS))
    return latest.select(
        *SITE_KEYS, F.map_from_arrays(stats, "v.stats").alias("stats"), "v.read_count",
        F.map_from_arrays(flags, "v.flags").alias("flags"),
    )
