"""The jobs, one function (spark, root) -> DataFrame each, grouped by feed."""
