"""Build plans: which models to materialize, in what order, and which tests must pass first."""
