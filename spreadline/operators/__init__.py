"""DataFrame operators: contracts, aggregation, frames, preprocessing, evaluation, runs, profiles."""
