"""Spark-native analytics for game store catalogs.

The package cleans raw catalog exports, derives features (price tiers,
sentiment, owner midpoints, a weighted success score), ranks and correlates
segments, trains free-versus-paid classifiers, learns score weights, renders
and parses text reports, and publishes JSON result collections.  Every job is
a lazy DataFrame plan; only scalar metrics, model parameters and bounded
vocabularies ever reach the driver.
"""

__version__ = "0.1.0"
