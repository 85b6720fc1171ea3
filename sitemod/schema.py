"""Column names, value lists and types shared by every job.

A *site* is a transcript position together with the 7-letter sequence
(``kmer``) around it; a *read* is one observation of a site made of nine
signal measures.  Every list here is a parameter default: jobs take the
list as an argument so a caller can swap it, but these are the values the
scoring model was designed around.
"""

from __future__ import annotations

from itertools import product

# The site key.  Two sequences at one position are two sites.
SITE_KEYS = ["sample", "transcript_id", "transcript_position", "kmer"]

# The nine measures of a read, in the order of the numbers in a signal
# record: dwell time, signal deviation and signal mean at offsets -1, 0, +1.
MEASURES = [
    "dwell_m1", "sd_m1", "mean_m1",
    "dwell_c", "sd_c", "mean_c",
    "dwell_p1", "sd_p1", "mean_p1",
]

# Per-site statistics, in the column order of the merged statistics table.
STATS = ["mean", "median", "min", "max", "std", "last"]

STAT_COLUMNS = [f"{m}_{s}" for s in STATS for m in MEASURES]

READ_COUNT = "read_count"

# The 55 site values that are standardised for the single-dataset flow.
SITE_VALUES = STAT_COLUMNS + [READ_COUNT]

# The twelve statistics the classifier uses, in model input order.
SHORTLIST_STATS = [
    "mean_c_std", "dwell_c_last", "sd_p1_min", "dwell_m1_min",
    "mean_m1_std", "dwell_p1_last", "sd_c_min", "dwell_c_min",
    "sd_p1_last", "mean_p1_std", "dwell_p1_min", "dwell_m1_last",
]

# DRACH motifs: D in {A, G, T}, R in {G, A}, then "AC", then H in {A, C, T},
# enumerated with D outermost and H innermost.
DRACH_D = "AGT"
DRACH_R = "GA"
DRACH_H = "ACT"
MOTIFS = [d + r + "AC" + h for d, r, h in product(DRACH_D, DRACH_R, DRACH_H)]
MOTIF_FLAGS = [f"motif_{m.lower()}" for m in MOTIFS]

BASES = "ACGT"
FIRST_FLAGS = [f"first_{b.lower()}" for b in BASES]
LAST_FLAGS = [f"last_{b.lower()}" for b in BASES]
FLANK_FLAGS = FIRST_FLAGS + LAST_FLAGS
SEQUENCE_FLAGS = MOTIF_FLAGS + FLANK_FLAGS

# The 40 model inputs, in vector order.  Position stays the first input.
MODEL_INPUTS = ["transcript_position"] + SHORTLIST_STATS + [READ_COUNT] + SEQUENCE_FLAGS

READS_SCHEMA = (
    "sample string, transcript_id string, transcript_position bigint, kmer string, "
    "read_idx bigint, " + ", ".join(f"{m} double" for m in MEASURES)
)

LABEL_COLUMNS = ["gene_id", "transcript_id", "transcript_position", "label"]
LABEL_JOIN_KEYS = ["transcript_id", "transcript_position"]

SCORE_COLUMNS = ["transcript_id", "transcript_position", "score"]

# Nested type of one signal record: transcript -> position -> kmer -> reads.
SIGNAL_RECORD_TYPE = "map<string,map<string,map<string,array<array<double>>>>>"

# Sample roles and raw formats of the sample sheet.
ROLE_TRAIN, ROLE_TEST, ROLE_STUDY = "train", "test", "study"
FORMAT_GZIP, FORMAT_JSON, FORMAT_PARQUET = "gzip", "json", "parquet"
