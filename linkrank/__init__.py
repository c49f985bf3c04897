"""linkrank: a Spark-native PageRank engine for encyclopedia link graphs.

The engine reads title lines and link lines, builds the directed multigraph of
pages, runs the fixed-step PageRank iteration (with and without damping) and
writes rankings as text. Every stage is a function from DataFrames to
DataFrames, so it runs the same way on one machine or a large cluster.
"""

DAMPING = 0.85
STEPS = 26
