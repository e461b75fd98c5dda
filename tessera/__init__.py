"""tessera: graph measures, hybrid retrieval evaluation and all-pairs document
similarity joins, written as Spark DataFrame jobs.

Every operator is a function from DataFrames to a DataFrame; Catalyst plans it,
and the only actions are the caller's.  Sub-packages:

* ``sources``   - typed readers, cleaning/quarantine of raw input, table output
* ``functions`` - column expressions (tokenizer) and reusable plan fragments
                  (scalable numbering, top-k, probe ranks, blocked products)
* ``operators`` - graph, tf-idf, retrieval and similarity-join operators
* ``plans``     - whole jobs from tables on disk: ``(spark, data_dir) -> DataFrame``
* ``streaming`` - Structured Streaming upserts and incremental maintenance
"""

__version__ = "0.1.0"
