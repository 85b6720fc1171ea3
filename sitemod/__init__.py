"""Distributed per-site RNA modification scoring on Spark.

The package turns direct-RNA sequencing signal records into per-site
features and class-1 modification scores:

* ``sources``   readers and writers: signal lines and files, label CSVs,
                staged read tables, feature Parquet and score CSVs.
* ``functions`` column expressions: missing values, sequence flags.
* ``operators`` DataFrame -> DataFrame steps: site statistics, labels,
                standardisation, feature vectors, the boosted-tree model.
* ``plans``     whole jobs over a folder of tables, one per published query.
* ``streaming`` Structured Streaming versions of staging and featurising.
"""

__version__ = "0.1.0"
