"""Statistical and machine learning models. Each is fitted on the executors using the full dataset."""
