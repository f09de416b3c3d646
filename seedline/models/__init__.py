"""Outcome models: a feed-forward network, logistic regression, naive Bayes and a random forest."""
