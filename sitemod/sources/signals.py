"""Signal records: validate raw lines, report rejects, flatten accepted lines into reads.

A signal line is one JSON object ``{transcript: {position: {kmer: [read, ...]}}}``
where a read is a list of up to nine numbers.  Every line falls in exactly one
of three groups:

* ``invalid_json``  the text, ignoring surrounding white space, is not exactly
  one strict JSON value (blank, cut off, single-quoted, trailing text, a second
  object).  Bare ``NaN`` counts as a number.
* a shape problem   valid JSON that cannot be used, with the first reason of
  ``bad_shape``, ``bad_position``, ``non_numeric``, ``long_read``.
* accepted          everything else; ``{}`` and empty read lists give no reads.

All checks are Spark SQL expressions evaluated once per line in the scan stage;
the common path parses each line twice with Jackson (a length probe and the
typed parse) and never leaves the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitemod.schema import MEASURES, SIGNAL_RECORD_TYPE
from sitemod.session import checkpoint_root

REASON_INVALID_JSON = "invalid_json"
REASON_BAD_SHAPE = "bad_shape"
REASON_BAD_POSITION = "bad_position"
REASON_NON_NUMERIC = "non_numeric"
REASON_LONG_READ = "long_read"
SHAPE_REASONS = [REASON_BAD_SHAPE, REASON_BAD_POSITION, REASON_NON_NUMERIC, REASON_LONG_READ]

MAX_READ_VALUES = 9

# read_idx orders reads by line number, then by place in the line, without any
# shuffle. Lines below 2^33 have room for 2^29 reads each, more than a text can
# hold. Higher numbers share the upper half of the keys: all that have their
# highest bit in common have equal room, 2^17 reads at line 2^40, and the room
# halves as the numbers double.
NEAR_LINE_BITS = 33
NEAR_READ_BITS = 62 - NEAR_LINE_BITS
FAR_ROOM_BITS = 57

# Strict Jackson settings for the typed parse.  Bare NaN is rewritten to null
# before parsing, so non-numeric numbers can stay disallowed; that makes a
# quoted "NaN" a string, as it is.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# What stands before the next NaN outside of strings: other characters, and whole strings.
BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]++|\\.)*+"|N(?!aN))*+)NaN'

# As it stands in a SQL literal, where each backslash is written twice.
POSITION_PATTERN = r"\\A[+-]?[0-9]+\\z"

NUMERIC_VARIANT = r"^(VOID|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

VARIANT_RECORD_TYPE = "map<string,map<string,map<string,array<array<variant>>>>>"


def _nested_exists(record: str, read_pred: str | None = None, *, nulls: bool = False,
                   position_pred: str | None = None) -> str:
    """SQL that is true when some part of a nested record matches.

    ``nulls`` looks for a null transcript, position or kmer value or a null
    read; ``position_pred`` tests position keys (as ``pk``); ``read_pred``
    tests reads (as ``r``).
    """
    if nulls:
        return (
            f"exists(map_values({record}), t -> t IS NULL OR exists(map_values(t), p -> p IS NULL "
            f"OR exists(map_values(p), k -> k IS NULL OR exists(k, r -> r IS NULL))))"
        )
    if position_pred is not None:
        return f"exists(map_values({record}), t -> exists(map_keys(t), pk -> {position_pred}))"
    return (
        f"exists(map_values({record}), t -> exists(map_values(t), p -> "
        f"exists(map_values(p), k -> exists(k, r -> {read_pred}))))"
    )


def _bad_position_pred() -> str:
    return f"NOT (pk rlike '{POSITION_PATTERN}') OR try_cast(pk AS BIGINT) IS NULL"


def _typed_reason(typed: str) -> str:
    """Reason for a line that passed the typed parse (its values are all numbers or null)."""
    return (
        f"CASE WHEN {_nested_exists(typed, nulls=True)} THEN '{REASON_BAD_SHAPE}' "
        f"WHEN {_nested_exists(typed, position_pred=_bad_position_pred())} THEN '{REASON_BAD_POSITION}' "
        f"WHEN {_nested_exists(typed, f'size(r) > {MAX_READ_VALUES}')} THEN '{REASON_LONG_READ}' "
        f"ELSE NULL END"
    )


def _variant_reason(norm: str) -> str:
    """Reason for a valid line the typed parse refused: a wrong kind or a non-number.

    Only these few lines are parsed into a variant and inspected element by
    element.
    """
    vg = f"try_variant_get(try_parse_json({norm}), '$', '{VARIANT_RECORD_TYPE}')"
    non_numeric = f"exists(r, x -> NOT (schema_of_variant(x) rlike '{NUMERIC_VARIANT}'))"
    return (
        f"CASE WHEN {vg} IS NULL THEN '{REASON_BAD_SHAPE}' "
        f"WHEN {_nested_exists(vg, nulls=True)} THEN '{REASON_BAD_SHAPE}' "
        f"WHEN {_nested_exists(vg, position_pred=_bad_position_pred())} THEN '{REASON_BAD_POSITION}' "
        f"WHEN {_nested_exists(vg, non_numeric)} THEN '{REASON_NON_NUMERIC}' "
        f"WHEN {_nested_exists(vg, f'size(r) > {MAX_READ_VALUES}')} THEN '{REASON_LONG_READ}' "
        f"ELSE '{REASON_BAD_SHAPE}' END"
    )


def _without_bare_nan(line: Column) -> Column:
    return F.when(F.instr(line, "NaN") > 0, F.regexp_replace(line, BARE_NAN, "$1null")).otherwise(line)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``record`` (the typed record of an accepted line, else null) and ``reason``.

    ``reason`` is null for accepted lines, ``invalid_json`` for lines that are
    not one strict JSON value, or the first shape problem of a valid line.
    All input columns are kept.
    """
    staged = lines.withColumn("_norm", _without_bare_nan(F.col("line"))).withColumn(
        "_typed", F.from_json(F.col("_norm"), SIGNAL_RECORD_TYPE, STRICT_JSON)
    )
    # Both lengths are right only if the text neither ends the array early nor holds a second value.
    single_value = F.coalesce(
        F.expr("json_array_length(concat('[', _norm, ',0]')) = 2 AND json_array_length(concat('[', _norm, ']')) = 1"),
        F.lit(False),
    )
    strict_ok = F.col("_typed").isNotNull() | F.expr("try_parse_json(_norm) IS NOT NULL")
    reason = (
        F.when(~(single_value & strict_ok), F.lit(REASON_INVALID_JSON))
        .when(F.col("_typed").isNotNull(), F.expr(_typed_reason("_typed")))
        .otherwise(F.expr(_variant_reason("_norm")))
    )
    return (
        staged.withColumn("reason", reason)
        .withColumn("record", F.when(F.col("reason").isNull(), F.col("_typed")))
        .drop("_norm", "_typed")
    )


REJECT_COLUMNS = ["sample", "file_path", "line_no", "line", "reason"]


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Lines that are not valid JSON, with reason ``invalid_json``."""
    return classified.where(F.col("reason") == REASON_INVALID_JSON).select(*REJECT_COLUMNS)


def bad_shape_lines(classified: DataFrame) -> DataFrame:
    """Valid JSON lines whose shape, position keys or reads cannot be used."""
    return classified.where(F.col("reason").isin(SHAPE_REASONS)).select(*REJECT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Every rejected line with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


_FLAT_READS = (
    "flatten(transform(map_entries(record), t -> flatten(transform(map_entries(t.value), p -> "
    "flatten(transform(map_entries(p.value), k -> transform(k.value, r -> named_struct("
    "'transcript_id', t.key, 'position_text', p.key, 'kmer', k.key, 'values', r))))))))"
)


def _read_index(line_no: Column, ordinal: Column) -> Column:
    """File-order index of a read, from its line number and its place in the line."""
    near = line_no < (1 << NEAR_LINE_BITS)
    top = F.length(F.bin(line_no)) - 1
    read_bits = F.when(near, F.lit(NEAR_READ_BITS)).otherwise(FAR_ROOM_BITS - top)

    def shift(value: Column, bits: Column) -> Column:
        return F.call_function("shiftleft", value, bits)

    one = F.lit(1).cast("bigint")
    first = F.lit(1 << 62) + shift((top - NEAR_LINE_BITS).cast("bigint"), F.lit(FAR_ROOM_BITS))
    far = first + shift(line_no - shift(one, top), read_bits)
    fits = (line_no >= 0) & (read_bits >= 0) & (shift(one, read_bits) > ordinal)
    return F.when(
        ~fits, F.raise_error(F.concat(F.lit("no place in file order for read "), ordinal, F.lit(" of line "), line_no))
    ).otherwise(F.when(near, shift(line_no, F.lit(NEAR_READ_BITS))).otherwise(far) + ordinal)


def flatten_reads(classified: DataFrame) -> DataFrame:
    """One row per read of each accepted line.

    Columns: sample, file_path, line_no, transcript_id, position_text, kmer,
    read_idx and ``values`` (the read's numbers in order, NaN as null, padded
    with nulls to nine).  Keys keep their exact text.  ``read_idx`` grows with
    file order: by line number, then by textual order inside the line.
    """
    exploded = classified.select(
        "sample", "file_path", "line_no",
        F.posexplode(F.when(F.col("reason").isNull(), F.expr(_FLAT_READS))).alias("_ord", "_read"),
    )
    padded = F.transform(F.sequence(F.lit(0), F.lit(MAX_READ_VALUES - 1)), lambda i: F.get(F.col("_read.values"), i))
    return exploded.select(
        "sample", "file_path", "line_no",
        F.col("_read.transcript_id").alias("transcript_id"),
        F.col("_read.position_text").alias("position_text"),
        F.col("_read.kmer").alias("kmer"),
        _read_index(F.col("line_no"), F.col("_ord").cast("bigint")).alias("read_idx"),
        padded.alias("values"),
    )


def name_measures(flat: DataFrame, measures: list[str] = MEASURES) -> DataFrame:
    """Spread ``values`` into the nine named measure columns (slot i -> measure i)."""
    others = [c for c in flat.columns if c != "values"]
    return flat.select(*others, *[F.get(F.col("values"), i).alias(m) for i, m in enumerate(measures)])


def cast_position(named: DataFrame) -> DataFrame:
    """The reads shape every later job uses: numeric position, file columns dropped.

    ``'0244'`` and ``'244'`` become the same position; accepted lines only
    carry position keys that are base-10 integers, so the cast never fails.
    """
    return named.select(
        "sample", "transcript_id",
        F.col("position_text").try_cast("bigint").alias("transcript_position"),
        "kmer", "read_idx", *MEASURES,
    )


def line_contents(classified: DataFrame) -> DataFrame:
    """What each line holds: one row per site of a line, with its reads and missing values.

    Columns: sample, reason, ``first`` (true on one row of each line), the site
    key (null for a line without reads), n_reads and n_missing.
    """
    known = "aggregate(k.value, 0L, (n, r) -> n + size(filter(r, x -> x IS NOT NULL)))"
    sites = (
        "filter(flatten(transform(map_entries(record), t -> flatten(transform(map_entries(t.value), p -> "
        "transform(map_entries(p.value), k -> named_struct('transcript_id', t.key, "
        "'transcript_position', try_cast(p.key AS BIGINT), 'kmer', k.key, 'n_reads', size(k.value), "
        f"'n_missing', {MAX_READ_VALUES}L * size(k.value) - {known})))))), s -> s.n_reads > 0)"
    )
    return classified.select("sample", "reason", F.posexplode_outer(F.expr(sites)).alias("_at", "_site")).select(
        "sample", "reason", (F.coalesce("_at", F.lit(0)) == 0).alias("first"), "_site.*"
    )


class ParsedSignals(NamedTuple):
    """Result of parsing signal lines: typed reads and the rejected lines."""

    reads: DataFrame
    rejects: DataFrame


def parse_signal_lines(lines: DataFrame, keep: bool = False) -> ParsedSignals:
    """Lines (sample, file_path, line_no, line) -> typed reads and rejected lines.

    With ``keep`` the classified lines are written to the checkpoint folder, so
    a job that uses both the reads and the rejects parses every line once.
    """
    classified = classify_lines(lines)
    if keep:
        checkpoint_root(lines.sparkSession)
        # The text of an accepted line has served its purpose.
        classified = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).checkpoint()
    reads = cast_position(name_measures(flatten_reads(classified)))
    return ParsedSignals(reads, rejected_lines(classified))


def read_signal_files(spark: SparkSession, paths: str | list[str], sample: Column | None = None) -> DataFrame:
    """Read raw signal files (plain or gzipped JSON lines) as numbered lines.

    Returns (sample, file_path, line_no, line), the shape of a staged
    ``signal_lines`` table, so the same parser handles both.  The reader is the
    text source; it never infers a schema.

    ``line_no`` counts a sample's lines from 0, through all its files in the
    order of their names, however the files are split.  A scan numbers the rows
    of a split one after another, so a line's place in its split is its number
    less the smallest one there; the lines of all splits before it are added.
    Both come from one count with a row per split, so no lines are sorted.
    Numbered lines are then dealt out by file and line, so that one gzipped
    file, which is a single split, is parsed by many tasks.

    ``sample`` is an expression over ``file_path``; by default the file name
    without its extension.
    """
    if sample is None:
        sample = F.regexp_extract(F.col("file_path"), r"([^/]+?)(\.json)?(\.gz)?$", 1)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_scan_row"),
        F.col("value").alias("line"),
    )
    before = Window.partitionBy("sample").orderBy("file_path", "_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_scan_row").alias("_begin")).select(
        sample.alias("sample"), "file_path", "_split", "_begin", "_n"
    ).withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # A row for each split of some 100 MB: about a millionth of the text.
    return raw.join(F.broadcast(splits), ["file_path", "_split"]).select(
        "sample", "file_path", (F.col("_first") + F.col("_scan_row") - F.col("_begin")).alias("line_no"), "line"
    ).repartition("file_path", "line_no")


def sample_from_gzip_name(path: Column) -> Column:
    """``.../<sample>.json.gz`` -> ``<sample>``."""
    return F.regexp_extract(path, r"([^/]+)\.json\.gz$", 1)


def sample_from_folder(path: Column) -> Column:
    """``.../data/<sample>/data.json`` -> ``<sample>``."""
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)
