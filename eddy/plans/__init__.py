"""Ready-made analyses. Each query is a function ``(spark, base_dir) -> DataFrame``
over the raw tables in ``base_dir``, built from ``DataFrame -> DataFrame`` steps
that can be reused on other inputs."""
