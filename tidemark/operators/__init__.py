"""DataFrame-to-DataFrame operators built from Spark's relational primitives."""
