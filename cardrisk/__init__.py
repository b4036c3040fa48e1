"""Card-transaction risk analytics on Spark.

Rule scoring and labelling of transactions, per-card behaviour (activity, moving
spend baseline, anomaly scores, velocity, fraud bursts), store reports, windowed
merchant statistics, stream jobs and an imbalanced-class model comparison, all
expressed as DataFrame, Structured Streaming and MLlib operations.
"""

__version__ = "0.1.0"
