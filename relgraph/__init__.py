"""relgraph: mine relationships between named entities in text collections with Spark.

The library turns a corpus of text lines and a list of names into a weighted
co-occurrence graph, ranks the names with weighted PageRank, groups them into
communities with two label-propagation variants, and exports the result as
tab-separated result files or as a GEXF graph.  Every stage is a function from
DataFrames to DataFrames, so Catalyst plans the whole chain and the work runs
on the cluster, never on the driver.
"""

__version__ = "0.1.0"
