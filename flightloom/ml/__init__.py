"""Departure delay prediction: data splits, two classifiers, evaluation, model storage and scoring."""
