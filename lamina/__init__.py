"""lamina: classification on labelled tables of any size, built on Spark.

The library profiles and cleans labelled rows, standardises features, makes
exact and repeatable train/test splits, fits regularised logistic regression
with MLlib, reports confusion matrices and per-class metrics, stores versioned
models and scores batches or streams of predict requests.

Sub-packages:

* ``functions`` - column expressions (missing values, names, JSON and CSV text).
* ``sources``   - readers that turn raw tables, CSV uploads and request bodies
  into typed labelled rows.
* ``operators`` - DataFrame operators: cleaning, scaling, splitting, fitting,
  metrics and linear scoring.
* ``plans``     - whole jobs that read the input tables of a base folder and
  return a DataFrame, plus model storage.
* ``streaming`` - Structured Streaming scoring of predict requests.
"""

__version__ = "0.1.0"
