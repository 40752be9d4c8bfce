"""tessellake: data-engineering and analytics jobs expressed as Spark DataFrame plans.

Layout
------
sources/    reading raw tables, text lines and file streams; lake writes and snapshots
functions/  Column-level helpers (parsers, text cleaning, geo) and scalar
            distribution tails used to finish statistical tests
operators/  DataFrame -> DataFrame building blocks (cleaning, windows, statistics,
            text, html, models)
plans/      the jobs themselves: each public function takes (spark, root) where
            root is the folder holding one parquet file per raw table
streaming/  Structured Streaming forms of the lake jobs
"""

__version__ = "0.1.0"
