"""End-to-end jobs built from the operators: features, training, tuning, scoring, profiling."""
