"""Card-payment fraud analytics on Spark: cleaning, features, models, thresholds and interpretable rules."""

__version__ = "0.1.0"
