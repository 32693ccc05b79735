"""The late delivery classifier: training data, random forest model, evaluation and experiments."""
