"""DataFrame-to-DataFrame operators: panel preparation, fits, analytics, curation and checks."""
