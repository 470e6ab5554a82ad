"""DataFrame-to-DataFrame operators: models, checks and analyses."""
