"""Printed result lines and integer arithmetic with truncation toward zero."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def truncated_div(numerator: str, denominator: str) -> Column:
    """Integer division of two long columns (given by name), truncated toward zero.

    Spark's ``div`` follows Java integer division, so ``-7 div 2`` is ``-3``.
    """
    return F.expr(f"`{numerator}` div `{denominator}`")


# The line the capture-lag job prints per change: parsed count, total delay,
# this change's delay and the mean delay (an integer mean printed with ".0").
LAG_LABEL_FORMAT = "解析数据:%d,总延迟:%d,当前解析延迟:%d,平均延迟:%d.0"


def lag_label(n: Column, total: Column, lag: Column, mean: Column) -> Column:
    """Render the running capture-lag statistics as the printed label line."""
    return F.format_string(LAG_LABEL_FORMAT, n, total, lag, mean)
