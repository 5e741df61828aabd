"""tabscore: churn feature preparation, model training and risk scoring on Spark.

The library turns raw customer snapshots, activity events and scoring requests into
prepared training sets, point-in-time feature tables, trained regression models and
scored, banded predictions.  Every operator is a DataFrame -> DataFrame function or a
Column builder over Spark's public DataFrame, MLlib and Structured Streaming APIs, so the
work is planned by Catalyst and runs on the executors.
"""

__version__ = "0.1.0"
