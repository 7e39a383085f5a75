"""DataFrame operators: roll-ups, imputation, recodes, screening, dependency measures,
graph features, sampling, models, calibration and evaluation."""
