"""DataFrame operators: corpus statistics, features, clustering and metrics."""
