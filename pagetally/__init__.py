"""pagetally: word counts over page titles and link-graph analytics, as Spark jobs.

The package is layered:

* ``sources``   -- typed readers for the page dump tables and plain text files.
* ``functions`` -- column expressions (tokenising, trimming, link-line parsing).
* ``operators`` -- reusable ``DataFrame -> DataFrame`` steps (top-N, ranks, in-degree ...).
* ``plans``     -- the end-to-end jobs, each a function of ``(spark, tables_dir, ...)``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
* ``llm``       -- operators that prepare language-model training data.

Outside ``llm``, everything runs on Spark's built-in expressions; no row passes through Python.
"""

__version__ = "0.1.0"
