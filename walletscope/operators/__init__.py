"""DataFrame -> DataFrame operators: panels, profiles, features, ranks, statistics, metrics."""
