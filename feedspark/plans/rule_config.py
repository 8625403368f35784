"""The rule catalogue with stored switches (see :mod:`feedspark.plans.switches`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.operators.rules import RULES, RULES_BY_CODE
from feedspark.plans.switches import store_switch, switched_off


def disabled_rules(spark: SparkSession, path: str) -> set[str]:
    """Codes of the rules switched off."""
    return switched_off(spark, path)


def set_rule_enabled(spark: SparkSession, path: str, rule_code: str, enabled: bool) -> None:
    """Switch a rule on or off for later runs."""
    if rule_code not in RULES_BY_CODE:
        raise ValueError(f"no rule is called {rule_code}")
    store_switch(spark, path, rule_code, enabled)


def rule_catalogue(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Every rule with its severity, table, description, the other member files it
    consults and its enabled flag."""
    off = disabled_rules(spark, path) if path else set()
    return spark.createDataFrame(
        [(r.code, r.severity, r.table, r.description, sorted(f"{t}.txt" for t in r.depends_on), r.code not in off) for r in RULES],
        "rule_code string, severity string, table_name string, description string, required_files array<string>, enabled boolean",
    )
