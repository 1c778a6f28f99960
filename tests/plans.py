"""The physical operators of a query, to test what it shuffles and sorts."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame


def operators(df: DataFrame) -> list[str]:
    """Names of the operators, from the result down to the tables."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"^[^A-Za-z]*(?:\(\d+\) )?([A-Z][A-Za-z]+)", plan, re.MULTILINE)
