"""Control totals for verifying that a stage did not drop or duplicate sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.errors import TotalsMismatchError
from lotledger.functions.sales import sum_or_zero
from lotledger.runtime import union_all

# Revenue is summed as four 16-bit limbs. These sums cannot overflow at any realistic table size,
# and are many times faster than a single high-precision decimal sum.
_REVENUE_LIMBS = {
    0: "revenue & 65535",
    16: "(revenue >> 16) & 65535",
    32: "(revenue >> 32) & 65535",
    48: "revenue >> 48",
}


def require_same_totals(**stages: DataFrame) -> None:
    """Raise unless all stages have the same row count and total revenue. Reads only ``revenue``."""
    limb_sums = F.array(
        *(sum_or_zero(F.expr(expr)) for expr in _REVENUE_LIMBS.values())
    )
    aggregations = [F.count("*").alias("count"), limb_sums.alias("pieces")]
    stage_metrics = (
        df.agg(F.lit(stage).alias("stage"), *aggregations)
        for stage, df in stages.items()
    )
    totals = {
        stage: (
            count,
            sum(
                limb << shift for shift, limb in zip(_REVENUE_LIMBS, limbs, strict=True)
            ),
        )
        for stage, count, limbs in union_all(*stage_metrics).collect()
    }
    if len(set(totals.values())) > 1:
        raise TotalsMismatchError(
            f"row count and revenue differ between stages: {totals}"
        )
