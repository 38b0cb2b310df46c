"""Expression builders. They return Spark SQL strings, so an expression of any size takes a single JVM call."""
