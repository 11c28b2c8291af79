"""DataFrame-in, DataFrame-out operators: splits, distributions, drift tests,
integrity and train/test checks, profiles, metrics and models."""
