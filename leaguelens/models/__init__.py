"""Random-forest models: pipelines, fitting, scoring, evaluation and storage."""
