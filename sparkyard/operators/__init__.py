"""DataFrame -> DataFrame operators: relational building blocks, loads, quality checks,
profiles, time series, features, models, metrics and retrieval."""
