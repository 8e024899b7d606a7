"""Distributed classifiers and a forecaster. Training data is never collected to a single node."""
