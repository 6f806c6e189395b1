"""Features, training and persistence for churn classifiers."""
