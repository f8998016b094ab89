"""Job invocations as data: validating command lines and running them as Spark jobs."""
