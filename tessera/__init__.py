"""tessera: analytics jobs on Spark DataFrames.

Each job reads declared-schema Parquet tables, expresses its work with the
DataFrame API (joins, grouping, windows, streaming state) and returns a
DataFrame, so Catalyst can prune columns, push filters into the scan and
choose join strategies at runtime.

Domains: movie ratings (``plans.ratings``), job postings (``plans.postings``),
credit default (``plans.credit`` and ``plans.credit_models``), a learning
platform (``plans.learning``), a market monitor (``plans.market``) and
classifier evaluation (``plans.evaluation``).
"""

__version__ = "0.1.0"
