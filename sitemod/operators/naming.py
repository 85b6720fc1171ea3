"""Rename site tables to and from the legacy column names of older result files.

Users moving result files between this library and tools that expect the
legacy layout can translate column names both ways.  Our ``<measure>_<stat>``
is the legacy ``<measure name>_read_<stat>``; ``read_count`` is ``Read counts``;
``motif_agaca`` is ``AGACA_motif``; ``first_a`` / ``last_a`` are
``First_Nucleotide_A`` / ``Last_Nucleotide_A``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitemod.schema import BASES, MEASURES, MOTIFS, READ_COUNT, STATS

# Legacy names of the nine measures, in measure order (dwell, sd, mean at -1, 0, +1).
LEGACY_MEASURE_NAMES = [
    "-1 dwelling time", "-1 sd signal", "-1 mean signal",
    "central dwelling time", "central sd signal", "central mean signal",
    "+1 dwelling time", "+1 sd signal", "+1 mean signal",
]
# Legacy names of the kmer and the read count.
LEGACY_KMER = "Nucleotide Sequence"
LEGACY_READ_COUNT = "Read counts"


def legacy_names() -> dict[str, str]:
    """Our column name -> the legacy column name, for every renamed column."""
    out = {"kmer": LEGACY_KMER, READ_COUNT: LEGACY_READ_COUNT}
    for ours, theirs in zip(MEASURES, LEGACY_MEASURE_NAMES):
        out[ours] = theirs
        for s in STATS:
            out[f"{ours}_{s}"] = f"{theirs}_read_{s}"
    for m in MOTIFS:
        out[f"motif_{m.lower()}"] = f"{m}_motif"
    for b in BASES:
        out[f"first_{b.lower()}"] = f"First_Nucleotide_{b}"
        out[f"last_{b.lower()}"] = f"Last_Nucleotide_{b}"
    return out


def to_legacy_names(df: DataFrame) -> DataFrame:
    """Rename our columns to the legacy names; other columns are kept as they are."""
    names = legacy_names()
    return df.withColumnsRenamed({c: names[c] for c in df.columns if c in names})


def from_legacy_names(df: DataFrame) -> DataFrame:
    """Rename legacy column names to ours; other columns are kept as they are."""
    back = {v: k for k, v in legacy_names().items()}
    return df.withColumnsRenamed({c: back[c] for c in df.columns if c in back})
