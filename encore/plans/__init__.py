"""Jobs over a folder of stored tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and composes the operators. Modules:

* :mod:`.ingest` - play-log ingest, validation and text-line jobs
* :mod:`.ratings` - rating preparation, splits and exports
* :mod:`.content` - content filling and its evaluation
* :mod:`.baselines` - baseline predictors, metrics and tuning
* :mod:`.catalogue` - id keys, dictionaries and id translation
* :mod:`.features` - song features and k-means clustering
* :mod:`.similarity` - song distances and nearest neighbours
* :mod:`.collaborative` - ALS training, tuning, scoring and the hybrid
"""
