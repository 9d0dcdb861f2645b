"""textloom: mining short user comments on Spark.

The package turns comment text into character and word graphs, ranks their
vertices with PageRank, clusters digit-encoded comment vectors with k-means and
trains a Naive Bayes classifier on cluster-derived labels.  Every operator is a
function over DataFrames built from Spark SQL expressions, so the work runs on
the executors and scales with the cluster.

Layout:

* ``functions``  column expressions (text cleaning, code points, numeric text)
* ``sources``    table schemas, readers and writers (text files, collections)
* ``operators``  text, graph, PageRank, clustering and classification operators
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
