"""Domain-neutral ``DataFrame -> DataFrame`` operators the jobs are composed of."""
