"""Data-quality gates: check the input, run a job into staging, check its output, then publish.

Each gate is one aggregation pass over the table it checks. Only the one-row results of those
aggregations reach the driver, to decide whether to go on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("failing_rows", T.LongType(), False),
        T.StructField("passed", T.BooleanType(), False),
    ]
)


@dataclass(frozen=True)
class CheckResult:
    check_name: str
    stage: str
    failing_rows: int
    passed: bool


def input_checks(
    raw: DataFrame,
    schema: T.StructType,
    dedup_keys: Sequence[str],
    max_duplicate_rate: float = 0.05,
) -> list[CheckResult]:
    """'input_schema' and 'duplicate_rate' on an input read as it is, before any cast.

    'input_schema' fails when a declared column is absent (every row failing) or a non-NULL value
    does not cast to its declared type. 'duplicate_rate' counts rows that are not their key's
    survivor (all rows minus distinct keys, NULL being one key) and passes at most at the rate.
    """
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    bad_cast = F.lit(False)
    for f in schema.fields:
        if f.name in raw.columns:
            c = F.col(f.name)
            bad_cast = bad_cast | (c.isNotNull() & c.try_cast(f.dataType).isNull())
    key_cols = [F.col(k) for k in dedup_keys if k in raw.columns]
    aggs = [F.count(F.lit(1)).alias("rows"), F.count_if(bad_cast).alias("bad_cast")]
    if key_cols and len(key_cols) == len(dedup_keys):
        key = F.struct(*key_cols)
        # count_distinct skips a NULL struct only when the struct itself is NULL, never here; a key
        # of all-NULL fields is one value, as NULL-equal-NULL dedup wants.
        aggs.append(F.count_distinct(key).alias("keys"))
    stats = raw.agg(*aggs).first()
    rows = int(stats["rows"])
    schema_failing = rows if missing else int(stats["bad_cast"])
    keys = int(stats["keys"]) if "keys" in stats.asDict() else rows
    duplicates = rows - keys
    return [
        CheckResult("input_schema", "input", schema_failing, schema_failing == 0),
        CheckResult(
            "duplicate_rate",
            "input",
            duplicates,
            duplicates <= max_duplicate_rate * rows,
        ),
    ]


def output_checks(staged: DataFrame, group: Sequence[str], rank: str, max_rank: int) -> list[CheckResult]:
    """'output_nulls' (rows holding a NULL outside the group columns) and 'output_ranks' (rows of groups whose ranks are not
    exactly 1..k with k at most ``max_rank``), from one pass over the staged output plus a pass
    over its per-group summary."""
    any_null = F.lit(False)
    for c in staged.columns:
        if c not in group:
            any_null = any_null | F.col(c).isNull()
    per_group = staged.groupBy(*group).agg(
        F.count(F.lit(1)).alias("k"),
        F.min(rank).alias("lo"),
        F.max(rank).alias("hi"),
        F.count_distinct(F.col(rank)).alias("distinct_ranks"),
        F.count_if(any_null).alias("null_rows"),
    )
    ok = (
        (F.col("lo") == 1)
        & (F.col("hi") == F.col("k"))
        & (F.col("distinct_ranks") == F.col("k"))
        & (F.col("k") <= max_rank)
    )
    stats = per_group.agg(
        F.coalesce(F.sum("null_rows"), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(~ok, F.col("k")).otherwise(0)), F.lit(0)).alias("bad_rank_rows"),
    ).first()
    nulls = int(stats["null_rows"])
    bad = int(stats["bad_rank_rows"])
    return [
        CheckResult("output_nulls", "output", nulls, nulls == 0),
        CheckResult("output_ranks", "output", bad, bad == 0),
    ]


def results_frame(spark: SparkSession, results: Sequence[CheckResult]) -> DataFrame:
    """The check results as a DataFrame, one row per check run."""
    return spark.createDataFrame(
        [(r.check_name, r.stage, r.failing_rows, r.passed) for r in results], CHECK_SCHEMA
    )
