"""barlake: a Spark-native data lake for daily stock quotes.

Raw CSV files and market-data JSON envelopes are cleaned into a staging
table, enriched with rolling technical indicators into a curated table,
scored by a small autoencoder to flag unusual trading days, and served
through paging, top-k and data-quality reports.  Pushed quote batches are
validated, scored against recent history and upserted, in batch or as a
Structured Streaming query.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own DataFrame API; I/O lives in :mod:`barlake.sources`, composed jobs in
:mod:`barlake.plans`, streams in :mod:`barlake.streaming`.
"""

from barlake.schemas import KEY, SERIES

__all__ = ["KEY", "SERIES"]
