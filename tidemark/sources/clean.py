"""Cleaning of the six operational tables.

Every table keeps one copy of exact duplicate rows; tickets keep their latest
version; fact rows that break a declared rule are quarantined under the first
rule they fail. Text codes are trimmed and lower-cased, nothing else changes.

Each table is tagged in one pass (distinct rows with their number of copies,
plus the rule that removes them or ``keep``) and written once, partitioned by
rule; the clean table is the ``keep`` partition and the removal report is an
aggregate over the written rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.contract import EVENT_TYPES, INVOICE_STATUSES, PRIORITIES
from tidemark.sources.storage import deal

KEEP = "keep"

# Text code columns normalised per table.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "accounts": ("segment",),
    "support_tickets": ("priority",),
    "invoices": ("status",),
    "account_events": ("event_type",),
}

USAGE_COUNTS = ("active_users", "sessions", "api_calls", "features_used", "error_events")


def normalise_codes(name: str, df: DataFrame) -> DataFrame:
    """Trim and lower-case the table's text code columns."""
    for column in CODE_COLUMNS.get(name, ()):
        df = df.withColumn(column, F.lower(F.trim(F.col(column))))
    return df


def _rule_chain(pairs: list[tuple[str, Column]]) -> Column:
    """First failing rule wins; rows failing none are kept."""
    expr = F.lit(KEEP)
    for rule, failed in reversed(pairs):
        expr = F.when(F.coalesce(failed, F.lit(False)), F.lit(rule)).otherwise(expr)
    return expr


def _fact_rules(name: str, known: Column) -> list[tuple[str, Column]]:
    orphan = [("orphan", known.isNull())]
    if name == "usage_daily":
        negative = reduce(
            lambda a, b: a | b, [F.coalesce(F.col(c), F.lit(0)) < 0 for c in USAGE_COUNTS]
        )
        return orphan + [("negative_count", negative)]
    if name == "support_tickets":
        return orphan + [
            ("bad_priority", ~F.coalesce(F.col("priority").isin(*PRIORITIES), F.lit(False))),
            ("closed_before_open", F.col("closed_at") < F.col("opened_at")),
            (
                "bad_satisfaction",
                F.col("satisfaction").isNotNull() & ~F.col("satisfaction").between(1, 5),
            ),
        ]
    if name == "invoices":
        return orphan + [
            ("bad_status", ~F.coalesce(F.col("status").isin(*INVOICE_STATUSES), F.lit(False)))
        ]
    if name == "nps_responses":
        return orphan + [
            ("bad_score", F.col("score").isNull() | ~F.col("score").between(0, 10))
        ]
    if name == "account_events":
        return orphan + [
            (
                "bad_event_type",
                ~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)),
            )
        ]
    raise ValueError(f"no cleaning rules for {name}")


def distinct_rows(name: str, rows: DataFrame) -> DataFrame:
    """Each different row once, with its number of ``copies``.

    Usage has few copies, so counting them before the shuffle would only fill
    memory and spill. Its rows are dealt by account and month instead, which
    also keeps the rows of an account's day together for later sums.
    """
    keys = rows.columns
    if name == "usage_daily":
        rows = deal(rows.withColumn("_month", F.trunc("usage_date", "month")), "account_id", "_month")
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).select(*keys, "copies")


def tag_table(name: str, raw: DataFrame, account_ids: DataFrame | None) -> DataFrame:
    """Distinct rows of a raw table with ``copies`` and the ``rule`` they fall under.

    ``account_ids`` holds the known account ids (one column ``account_id``);
    it is unused for the accounts table itself.
    """
    columns = raw.columns
    distinct = distinct_rows(name, normalise_codes(name, raw))
    if name == "accounts":
        return distinct.withColumn("rule", F.lit(KEEP))

    known = account_ids.select("account_id", F.lit(True).alias("_known")).distinct()
    tagged = distinct.join(known, "account_id", "left")
    pairs = _fact_rules(name, F.col("_known"))
    if name == "support_tickets":
        latest_first = Window.partitionBy("ticket_id").orderBy(
            F.col("updated_at").desc(), F.col("closed_at").desc_nulls_last()
        )
        tagged = tagged.withColumn("_version", F.row_number().over(latest_first))
        pairs = [("superseded", F.col("_version") > 1)] + pairs
    return tagged.withColumn("rule", _rule_chain(pairs)).select(*columns, "copies", "rule")


def removal_counts(name: str, tagged: DataFrame) -> DataFrame:
    """Rows removed per rule (duplicates are the surplus copies)."""
    by_rule = (
        tagged.where(F.col("rule") != KEEP)
        .groupBy("rule")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    duplicates = tagged.agg(F.sum(F.col("copies") - 1).alias("rows")).select(
        F.lit("duplicate").alias("rule"), F.col("rows")
    )
    return (
        duplicates.unionByName(by_rule)
        .where(F.col("rows") > 0)
        .select(F.lit(name).alias("table_name"), "rule", F.col("rows").cast("bigint").alias("rows"))
    )
