"""Data quality gate that validates sales and quarantines invalid rows."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.dates import has_valid_date, is_valid_date_id
from lotledger.operators.totals import require_same_totals
from lotledger.plans.warehouse import Warehouse
from lotledger.runtime import run_concurrently, union_all


def quality_rules() -> dict[str, Column]:
    """Return the failure condition for each rule. Conditions never evaluate to null."""
    return {
        "missing_id": _any_blank("branch_id", "dealer_id", "model_id"),
        "missing_name": _any_blank("branchname", "dealername"),
        "bad_date_id": ~is_valid_date_id(),
        "bad_calendar": ~has_valid_date(),
        "no_revenue": F.isnull("revenue"),
        "no_units": F.coalesce("units_sold", F.lit(0)) == 0,
    }


def run_quality_gate(warehouse: Warehouse, source: DataFrame) -> DataFrame:
    """Split the source into ``silver.validated_sales`` and ``quarantine.faulty_sales``.

    Each invalid row is written once, with all its ``failed_rules``. Returns failure counts per
    load and rule, computed from the two output tables.
    """
    rules = quality_rules()
    is_invalid = reduce(operator.or_, rules.values())
    failed_rules = F.array_compact(
        F.array(*(F.when(rule, name) for name, rule in rules.items()))
    )
    validated = warehouse.table("silver", "validated_sales")
    quarantine = warehouse.table("quarantine", "faulty_sales")
    run_concurrently(
        warehouse.spark,
        partial(validated.publish, source.filter(~is_invalid)),
        partial(
            quarantine.publish,
            source.filter(is_invalid).withColumn("failed_rules", failed_rules),
        ),
    )
    written = union_all(validated.read(), quarantine.read())
    require_same_totals(source=source, written=written)
    return _count_rule_failures(written, list(rules))


def _any_blank(*columns: str) -> Column:
    return reduce(
        operator.or_, (F.isnull(name) | (F.trim(name) == "") for name in columns)
    )


def _count_rule_failures(df: DataFrame, rules: list[str]) -> DataFrame:
    return (
        df.groupBy("load_no")
        .agg(
            F.count("*").alias("checked_rows"),
            F.count_if(F.isnull("failed_rules")).alias("clean_rows"),
            *(
                F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
                for rule in rules
            ),
        )
        .unpivot(
            ["load_no", "checked_rows", "clean_rows"], rules, "rule_name", "failed_rows"
        )
        .select("load_no", "rule_name", "checked_rows", "failed_rows", "clean_rows")
    )
