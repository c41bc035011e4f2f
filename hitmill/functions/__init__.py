"""Native Spark SQL column expressions that return null instead of failing on malformed values."""
