"""codesift: curate, measure, grade and classify Python source corpora with Spark.

Modules:

* ``sources``: reading the catalogue, tree and submission tables; versioned table writes; CSV and state I/O.
* ``functions``: column helpers and the single Python pass that turns source text into syntax facts.
* ``operators``: DataFrame-to-DataFrame steps (selection, deduplication, metrics, lint, scoring, text features,
  profiles, model preparation, training and evaluation).
* ``plans``: end-to-end jobs that read the tables from a folder and compose the operators.
* ``streaming``: Structured Streaming versions of the analyzer and of the label counts.
"""

__version__ = "0.1.0"
