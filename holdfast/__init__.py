"""Customer-churn data preparation, training, deployment and monitoring on Spark."""

__version__ = "0.1.0"
