"""DataFrame-to-DataFrame operators: terms, models, ingestion, entities, reports."""
