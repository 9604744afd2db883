"""Table operators: preparation, features, model fits, evaluation, tuning."""
