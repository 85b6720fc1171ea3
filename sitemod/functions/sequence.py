"""Sequence flags of a site's kmer: the DRACH motif and the two flanking bases."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitemod.schema import BASES, MOTIFS


def split_kmer_columns(kmer: str = "kmer") -> dict[str, Column]:
    """first_base, middle and last_base of a kmer column; their concatenation is the kmer."""
    k = F.col(kmer)
    n = F.length(k)
    return {
        "first_base": F.substring(k, 1, 1),
        "middle": F.when(n >= 2, k.substr(F.lit(2), n - 2)).otherwise(F.lit("")),
        "last_base": F.when(n >= 2, F.substring(k, -1, 1)).otherwise(F.lit("")),
    }


def motif_flag_columns(kmer: str = "kmer", motifs: list[str] = MOTIFS) -> dict[str, Column]:
    """One 0/1 column per motif: 1 when the kmer's middle letters contain it.

    The test is case-sensitive substring containment, so a middle with no
    motif gives all zeros and a lower-case kmer matches nothing.
    """
    mid = split_kmer_columns(kmer)["middle"]
    return {f"motif_{m.lower()}": F.coalesce(mid.contains(m).cast("int"), F.lit(0)) for m in motifs}


def flank_flag_columns(kmer: str = "kmer", bases: str = BASES) -> dict[str, Column]:
    """One-hot columns for the first and the last letter over ``bases``.

    All eight columns always exist; an N or any other letter gives zeros.
    """
    parts = split_kmer_columns(kmer)
    out: dict[str, Column] = {}
    for side, col in (("first", parts["first_base"]), ("last", parts["last_base"])):
        for b in bases:
            out[f"{side}_{b.lower()}"] = F.coalesce((col == b).cast("int"), F.lit(0))
    return out


def sequence_flag_columns(kmer: str = "kmer") -> dict[str, Column]:
    """The 26 sequence flags: 18 motif flags, then 8 flank flags."""
    return {**motif_flag_columns(kmer), **flank_flag_columns(kmer)}
