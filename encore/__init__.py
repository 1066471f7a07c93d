"""encore: a Spark-native engine for music recommendation data.

It turns raw play-count logs into normalised ratings, trains, tunes and
evaluates collaborative-filtering models, clusters songs by their artist
features, fills missing ratings from each listener's taste per cluster,
compares the two methods, computes song-to-song distances and nearest
neighbours, and translates catalogue ids in bulk.

Every operator is a plain ``DataFrame -> DataFrame`` function (usable with
``df.transform``) built from Spark SQL expressions, joins, aggregates and
windows, so Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
