"""stancegrid: sentiment analytics over forum comment tables, built on Spark.

The library cleans comment bodies into punctuation-aware n-grams with native
Spark expressions, trains two logistic-regression heads (positive and negative
stance) on a hand-labelled sample, scores the whole corpus once into a narrow
predictions table, and reports sentiment shares by story, day, state and vote
score.  Every step is a DataFrame transformation, so Catalyst plans it and the
cluster runs it; only bounded artefacts (the vocabulary, model weights and a
few metrics) ever reach the Spark driver.

Subpackages:

* ``sources``    -- table schemas, readers and writers (JSON, CSV, Parquet, reports)
* ``functions``  -- Column-level helpers (text cleaning, keys, dates, probabilities)
* ``operators``  -- DataFrame -> DataFrame building blocks (filters, joins,
  aggregates, features, models, data quality, sketches)
* ``plans``      -- end-to-end jobs over a folder of tables, one per query
* ``streaming``  -- Structured Streaming versions of staging, scoring and rollups

Also: ``constants`` (the values that define results: state names, markers,
thresholds, seeds), ``session`` (the adaptive-execution settings the jobs
rely on) and a command line, ``python -m stancegrid``.
"""

__version__ = "0.1.0"
