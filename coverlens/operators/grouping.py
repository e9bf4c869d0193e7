"""Grouping rare label combinations, so that none that is published stands for only a few people."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlens.session import materialize

OTHERS = "Outros"
#: The most telling labels are given up first.
GROUPED = ["cargo", "campus", "classe_cargo", "tipo_campus", "nivel_pretendido"]


def group_rare(counts: DataFrame, k: int) -> DataFrame:
    """Each combination of labels in ``counts`` with the labels it is published under, and its rows ``n``.

    For one column after the other, every combination that still has fewer than ``k`` rows gets the label
    for others there.  The original labels are kept with a leading underscore.  Only rare combinations take part in a
    join's matches, and each of those has fewer than ``k`` rows, however often one combination occurs.
    """
    rows = counts.groupBy(*GROUPED).agg(F.sum("n").alias("n")).select("*", *[F.col(c).alias(f"_{c}") for c in GROUPED])
    for column in GROUPED:
        rows = materialize(rows)
        rare = rows.groupBy(*[F.col(c).alias(f"rare_{c}") for c in GROUPED]).agg(F.sum("n").alias("rare_n")).where(F.col("rare_n") < k)
        found = rows.join(rare, equal_labels(rows, rare, "", "rare_"), "left")
        rows = found.withColumn(column, F.when(F.col("rare_n").isNotNull(), OTHERS).otherwise(F.col(column))).select(rows.columns)
    return materialize(rows)


def equal_labels(a: DataFrame, b: DataFrame, of_a: str, of_b: str) -> F.Column:
    """Whether two rows have the same labels, null being equal to null; the prefixes name each side's columns."""
    return reduce(lambda x, y: x & y, [a[of_a + c].eqNullSafe(b[of_b + c]) for c in GROUPED])


def relabel(fact: DataFrame, groups: DataFrame) -> DataFrame:
    """The fact under the labels of ``group_rare``; the granted level, which equals the requested one, follows it."""
    new = groups.select(*[F.col(f"_{c}") for c in GROUPED], *[F.col(c).alias(f"new_{c}") for c in GROUPED])
    joined = fact.join(new, equal_labels(fact, new, "", "_"))
    labels = {c: F.col(f"new_{c}") for c in GROUPED} | {"nivel_reconhecido": F.col("new_nivel_pretendido")}
    return joined.withColumns(labels).select(fact.columns)


def rare_cells(table: DataFrame, labels: list[str], count: str, k: int) -> DataFrame:
    """Rows of a published table with a count below ``k`` that name anything but others."""
    named = reduce(lambda x, y: x | y, [~F.col(c).eqNullSafe(OTHERS) for c in labels])
    return table.where((F.col(count) < k) & named)
