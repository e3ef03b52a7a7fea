"""End-to-end jobs: feature tables, model training and scoring."""
