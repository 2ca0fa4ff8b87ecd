"""linkreg: graph-regularised regression over linked product records, on Spark.

The library parses a multi-line product catalog export into typed tables, builds
per-product feature vectors and a directed co-purchase link graph, trains one linear
model per product whose coefficients are pulled towards those of linked products,
predicts unseen products from their linked neighbours and measures the result by
K-fold cross-validation. Every step is a DataFrame job; the driver only sees scalars.

Subpackages:

* ``sources``   - reading the export lines, record assembly, saved checkpoints.
* ``functions`` - column expressions: line fields, group encoding, fixed-width vectors.
* ``operators`` - table-level jobs: catalog, graph, model, validation, checkpoints.
* ``plans``     - end-to-end jobs and table-directory entry points.
* ``streaming`` - incremental ingest and monitoring with Structured Streaming.
"""

DIM = 12
"""Coefficients per product: 11 group slots followed by the average rating."""
