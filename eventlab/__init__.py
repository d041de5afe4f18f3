"""eventlab: Spark jobs for labelled collision-event tables.

The package decodes framed record shards, cleans events with the domain
rules of the collision data, stores them as Parquet, profiles every feature
and trains, evaluates and explains a random-forest classifier.  Every
operator is a function from DataFrames to DataFrames; reports are
DataFrames, never printouts.
"""

__version__ = "0.1.0"
