"""DataFrame-to-DataFrame operators: scoring, validation, card history, reports, models."""
