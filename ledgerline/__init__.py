"""ledgerline: accounts-payable analytics on Apache Spark.

Raw purchasing and payables extracts are landed verbatim (bronze), typed,
standardised and flagged (silver), and modelled as a star schema with a
Type 2 vendor dimension (gold).  Reports, dashboard measures, budget
comparisons and data checks are plain DataFrame functions over those layers.

Subpackages
-----------
functions   column expressions (date and money parsing, vocabularies, aging)
sources     reading extracts, landing bronze with lineage, delimited export
operators   cleaning, dimensions, facts, reports, measures, checks
plans       multi-step jobs: warehouse build, refresh, exports, job entry points
streaming   Structured Streaming variants of ingest and alerting
"""

__version__ = "0.1.0"
