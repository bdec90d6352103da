"""DataFrame operators: cleaning, audits, splitting, features, models, evaluation."""
