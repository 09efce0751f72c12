"""eventflow: event-feed analytics on Spark.

Subpackages: ``functions`` (column expressions), ``plans`` (reusable plan
shapes), ``operators`` (DataFrame-to-DataFrame operators), ``sources`` and
``sinks`` (connectors), ``streaming`` (stream plans and micro-batch jobs) and
``jobs`` (the runnable jobs, one ``(spark, root)`` function each).
"""
