"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

* :mod:`panefold.plans.trades`: captured trade messages;
* :mod:`panefold.plans.changes`: database change logs;
* :mod:`panefold.plans.lines`: received text lines and configured pipelines;
* :mod:`panefold.plans.delivery`: keyed, routed and asynchronous output;
* :mod:`panefold.plans.stream_jobs`: the stream jobs, run to completion over stored inputs.
"""
