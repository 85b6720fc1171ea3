"""Signal line parsing: validity, reject reasons, flattening and read order."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitemod.operators.statistics import site_statistics
from sitemod.sources import signals, tables

# Made-up signal lines for the test: line 3 holds two sites, line 4 is cut off
# and line 5 continues the site of line 1.
HAND_LINES = [
    '{"TX1":{"244":{"AAGACCA":[[1,2,100,1,4,110,3,6,90],[3,4,104,6,2,120,1,2,94]]}}}',
    '{"TX1":{"1000":{"CGGACTG":[[2,1,101,4,3,115,2,5,91]]}}}',
    '{"TX2":{"7":{"GTAACAT":[[4,3,98,3,1,112,5,4,88],[2,5,102,1,5,116,7,8,92]]},'
    '"30":{"TCCCCCC":[[5,2,99,5,2,111,4,3,89]]}}}',
    '{"TX2":{"55":{"AGAACTA":[[1,2',
    '{"TX1":{"244":{"AAGACCA":[[2,9,108,2,3,130,2,1,98]]}}}',
]


def lines_df(spark, texts, sample="S1"):
    rows = [(sample, f"data/{sample}/data.json", i * 10, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "sample string, file_path string, line_no bigint, line string")


def reasons(spark, texts):
    cl = signals.classify_lines(lines_df(spark, texts))
    return [r["reason"] for r in cl.orderBy("line_no").collect()]


def test_hand_fixture_reads_and_sites(spark):
    parsed = signals.parse_signal_lines(lines_df(spark, HAND_LINES))
    assert parsed.rejects.count() == 1
    assert parsed.reads.count() == 7
    stats = site_statistics(parsed.reads).orderBy("transcript_id", "transcript_position").collect()
    got = [(r.transcript_id, r.transcript_position, r.read_count, r.dwell_c_mean, r.dwell_c_median,
            r.dwell_c_min, r.dwell_c_max, round(r.dwell_c_std, 6), r.dwell_c_last) for r in stats]
    assert got == [
        ("TX1", 244, 3, 3.0, 2.0, 1.0, 6.0, 2.160247, 2.0),
        ("TX1", 1000, 1, 4.0, 4.0, 4.0, 4.0, 0.0, 4.0),
        ("TX2", 7, 2, 2.0, 2.0, 1.0, 3.0, 1.0, 1.0),
        ("TX2", 30, 1, 5.0, 5.0, 5.0, 5.0, 0.0, 5.0),
    ]


@pytest.mark.parametrize(
    "text, reason",
    [
        ("", "invalid_json"),
        ("   ", "invalid_json"),
        ("{'TX1':{'1':{'A':[[1]]}}}", "invalid_json"),
        ('{"TX1":{"1":{"A":[[1]]}}} trailing', "invalid_json"),
        ('{"TX1":{"1":{"A":[[1]]}}}{"TX2":{"1":{"A":[[1]]}}}', "invalid_json"),
        ('{"TX1":{"1":{"A":[[1,2', "invalid_json"),
        ("[1,2]", "bad_shape"),
        ("NaN", "bad_shape"),
        ('{"TX1":{"1":{"A":[1,2]}}}', "bad_shape"),
        ('{"TX1":null}', "bad_shape"),
        ('{"TX1":{"1":{"A":[null]}}}', "bad_shape"),
        ('{"TX1":{"x":{"A":[[1]]}}}', "bad_position"),
        ('{"TX1":{"1":{"A":[[1,"4.16"]]}}}', "non_numeric"),
        ('{"TX1":{"1":{"A":[[1,"NaN"]]}}}', "non_numeric"),
        ('{"TX1":{"1":{"A":[[true]]}}}', "non_numeric"),
        ('{"TX1":{"1":{"A":[[1,2,3,4,5,6,7,8,9,10]]}}}', "long_read"),
        ('{"TX1":{"x":{"A":[[1,2,3,4,5,6,7,8,9,10]]}}}', "bad_position"),
        ("{}", None),
        ('{"TX1":{"1":{"A":[]}}}', None),
        ('  {"TX1":{"0244":{"A":[[NaN, 1, null]]}}}  ', None),
    ],
)
def test_line_reasons(spark, text, reason):
    assert reasons(spark, [text]) == [reason]


def test_values_nan_null_and_padding(spark):
    flat = signals.flatten_reads(signals.classify_lines(lines_df(spark, [
        '{"TX1":{"0244":{"A":[[NaN,2,3,4,5,6,7,8],[1,2,3,4,5,6,7,8,null]]}}}',
    ])))
    rows = flat.orderBy("read_idx").collect()
    assert [r["values"] for r in rows] == [
        [None, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None],
        [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None],
    ]
    assert rows[0]["position_text"] == "0244"
    reads = signals.parse_signal_lines(lines_df(spark, ['{"TX1":{"0244":{"A":[[1]]}},"TX2":{"244":{"B":[[1]]}}}'])).reads
    assert sorted(r.transcript_position for r in reads.collect()) == [244, 244]


def test_read_idx_follows_line_then_text_order(spark):
    texts = ['{"T":{"1":{"A":[[1],[2]],"B":[[3]]},"2":{"C":[[4]]}}}', '{"T":{"1":{"A":[[5]]}}}']
    flat = signals.flatten_reads(signals.classify_lines(lines_df(spark, texts)))
    order = [r["values"][0] for r in flat.orderBy("read_idx").collect()]
    assert order == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_read_idx_keeps_file_order_for_any_line_number(spark):
    numbers = [0, 1, 2**33 - 1, 2**33, 2**33 + 1, 2**34 - 1, 2**34, 2**40, 2**40 + 1, 2**41 - 1, 2**41, 2**50, 2**56]
    text = '{"T":{"1":{"A":[[1],[2]]}}}'
    lines = spark.createDataFrame([("S", "f", n, text) for n in reversed(numbers)], "sample string, file_path string, line_no long, line string")
    flat = signals.flatten_reads(signals.classify_lines(lines)).orderBy("read_idx").collect()
    assert [(r.line_no, r["values"][0]) for r in flat] == [(n, v) for n in numbers for v in (1.0, 2.0)]
    assert len({r.read_idx for r in flat}) == len(flat)


def _brute(line):
    try:
        obj = json.loads(line)
    except ValueError:
        return "invalid_json", 0
    found, n = set(), 0
    if not isinstance(obj, dict):
        return "bad_shape", 0
    for pm in obj.values():
        if not isinstance(pm, dict):
            found.add("bad_shape")
            continue
        for p, km in pm.items():
            if not isinstance(km, dict):
                found.add("bad_shape")
                continue
            if not re.fullmatch(r"[+-]?[0-9]+", p):
                found.add("bad_position")
            for reads in km.values():
                if not isinstance(reads, list):
                    found.add("bad_shape")
                    continue
                for r in reads:
                    if not isinstance(r, list):
                        found.add("bad_shape")
                        continue
                    if any(not (v is None or isinstance(v, (int, float)) and not isinstance(v, bool)) for v in r):
                        found.add("non_numeric")
                    if len(r) > 9:
                        found.add("long_read")
                    n += 1
    for reason in signals.SHAPE_REASONS:
        if reason in found:
            return reason, 0
    return None, n


def test_classification_matches_python_json_on_table(spark, sf001):
    lines = tables.signal_lines(spark, sf001)
    got = {(r.file_path, r.line_no): r.reason for r in signals.classify_lines(lines).collect()}
    expected, n_reads = {}, 0
    for r in lines.collect():
        reason, n = _brute(r.line)
        expected[(r.file_path, r.line_no)] = reason
        n_reads += n
    assert got == expected
    assert signals.parse_signal_lines(lines).reads.count() == n_reads


def test_every_line_in_exactly_one_group(spark, sf001):
    cl = signals.classify_lines(tables.signal_lines(spark, sf001))
    total = cl.count()
    parts = (
        signals.malformed_lines(cl).count()
        + signals.bad_shape_lines(cl).count()
        + cl.where(F.col("reason").isNull()).count()
    )
    assert parts == total


def test_text_files_keep_order_across_small_splits(spark, scratch):
    # Made-up file: one site spread over many lines, so "last" depends on line order.
    texts = [f'{{"T":{{"5":{{"AAGACCA":[[{i},1,1,1,1,1,1,1,1]]}}}}}}' for i in range(400)]
    path = f"{scratch}/data/S9/data.json"
    import os
    os.makedirs(os.path.dirname(path))
    with open(path, "w") as fh:
        fh.write("\n".join(texts) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
        lines = signals.read_signal_files(spark, f"{scratch}/data/*/data.json",
                                          sample=signals.sample_from_folder(F.col("file_path")))
        reads = signals.parse_signal_lines(lines).reads
        assert reads.rdd.getNumPartitions() >= 1
        stats = site_statistics(reads).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(stats) == 1 and stats[0]["sample"] == "S9"
    assert stats[0]["dwell_m1_last"] == 399.0
    assert stats[0]["read_count"] == 400
    order = [r.dwell_m1 for r in reads.orderBy("read_idx").collect()]
    assert order == [float(i) for i in range(400)]
    assert Counter(r.line_no for r in lines.collect()).most_common(1)[0][1] == 1
