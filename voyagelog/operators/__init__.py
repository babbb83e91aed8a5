"""DataFrame operators composed from Spark built-ins: cohort joins, paths, line stats."""
