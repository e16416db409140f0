"""Rule evaluation, result rows and quarantine copies.

A rule is a boolean column that is TRUE on a failing row; NULL passes.  All
rules of a table are counted in one aggregate pass and quarantined in one
explode, so a suite costs one scan per table instead of one per rule.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tutorlake.functions.columns import hash_key


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    predicate: Column  # TRUE marks a failing row
    description: str = ""


def fails(rule: Rule) -> Column:
    return F.coalesce(rule.predicate, F.lit(False))


def evaluate_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per rule: rule_name, severity, total_rows, failed_rows, status."""
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(fails(r)).alias(f"_f{i}") for i, r in enumerate(rules)])
    entries = F.array(*[
        F.struct(F.lit(i).alias("rule_order"), F.lit(r.name).alias("rule_name"),
                 F.lit(r.severity).alias("severity"),
                 F.col(f"_f{i}").cast("long").alias("failed_rows"))
        for i, r in enumerate(rules)])
    out = counts.select(F.col("total_rows").cast("long").alias("total_rows"),
                        F.explode(entries).alias("_r"))
    return out.select(
        F.col("_r.rule_order").alias("rule_order"),
        F.col("_r.rule_name").alias("rule_name"), F.col("_r.severity").alias("severity"),
        "total_rows", F.col("_r.failed_rows").alias("failed_rows"),
        F.when(F.col("_r.failed_rows") == 0, F.lit("PASS"))
         .otherwise(F.col("_r.severity")).alias("status"))


def failed_rule_pairs(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """One row per (row, failed rule), with ``failed_rule`` and ``severity`` added."""
    tagged = F.array(*[
        F.when(fails(r), F.struct(F.lit(r.name).alias("failed_rule"),
                                  F.lit(r.severity).alias("severity"),
                                  F.lit(r.description or r.name).alias("failure_reason")))
        for r in rules])
    exploded = df.withColumn("_fail", F.explode(F.filter(tagged, lambda x: x.isNotNull())))
    return exploded.select("*", "_fail.*").drop("_fail")


def passing_rows(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows for which no rule is TRUE."""
    any_fail = F.lit(False)
    for r in rules:
        any_fail = any_fail | fails(r)
    return df.filter(~any_fail)


def quarantine_rows(df: DataFrame, rules: list[Rule], source_table: str,
                    record_id: Column, source_columns: list[str],
                    detected_at: Column) -> DataFrame:
    """Quarantine copies: one OPEN row per (failing row, rule), keyed by content."""
    row_json = F.to_json(F.struct(*[F.col(c) for c in source_columns]))
    pairs = failed_rule_pairs(df.withColumn("_record_id", record_id)
                              .withColumn("_raw_record", row_json), rules)
    return pairs.select(
        hash_key(F.lit(source_table), F.col("_record_id"), F.col("failed_rule"),
                 F.sha2(F.col("_raw_record"), 256)).alias("quarantine_id"),
        detected_at.alias("detected_at"),
        F.lit(source_table).alias("source_table"),
        F.col("_record_id").alias("record_id"),
        "failed_rule", "severity", "failure_reason",
        F.col("_raw_record").alias("raw_record"),
        (F.col("raw_payload") if "raw_payload" in df.columns
         else F.lit(None).cast("string")).alias("raw_payload"),
        F.lit("OPEN").alias("quarantine_status"))


def distinct_copies(rows: DataFrame, copies: Callable[[DataFrame], DataFrame], repeated: str = "_repeated") -> DataFrame:
    """The quarantine ``copies`` of ``rows``, one for each id.

    A copy's id holds its record's key, so only copies of records whose key is
    ``repeated`` are compared; all others stay where they are made.
    """
    return copies(rows.where(~F.col(repeated))).unionByName(
        copies(rows.where(repeated)).dropDuplicates(["quarantine_id"]))


def record_id_expr(columns: list[str]) -> Column:
    """Key parts as text joined by '||', NULL shown as __NULL__ (not hashed)."""
    return F.concat_ws("||", *[F.coalesce(F.col(c).cast("string"), F.lit("__NULL__"))
                               for c in columns])


def with_verdict(results: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """The results of a suite's rules, each with ``blocks`` and the suite's ``verdict``, PASS or FAIL.

    A failed rule blocks unless it only warns or copies of its rows are in
    ``quarantine`` (table_name, failed_rule).
    """
    failed = F.col("status").isin("FAIL", "CRITICAL")
    if quarantine is None:
        results = results.withColumn("blocks", failed)
    else:
        held = quarantine.select("table_name", F.col("failed_rule").alias("rule_name")).distinct().withColumn(
            "_held", F.lit(True))
        results = results.join(held, ["table_name", "rule_name"], "left").withColumn(
            "blocks", failed & F.col("_held").isNull()).drop("_held")
    suite = Window.partitionBy(F.lit(1))  # a row for each rule, so always small
    return results.withColumn("verdict", F.when(F.max("blocks").over(suite), "FAIL").otherwise("PASS"))
