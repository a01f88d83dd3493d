"""Counts and sums per group, computed in full or updated incrementally from a change feed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflux.functions.columns import column, parse_column_names, quote

SIGN = "sign"
MEASURED_ROWS = "measured_rows"


def to_signed_rows(changes: DataFrame) -> DataFrame:
    """Explode a change feed's `old` and `new` states into rows with a `sign`: -1 to retract, 1 to add."""
    signed_states_sql = f"inline(array(struct(old AS state, -1 AS {SIGN}), struct(new AS state, 1 AS {SIGN})))"
    keys = [quote(name) for name in changes.drop("change_type", "old", "new").columns]
    return (
        changes.selectExpr(*keys, signed_states_sql)
        .filter(F.col("state").isNotNull())
        .select(*keys, "state.*", SIGN)
    )


@dataclass(frozen=True)
class Rollup:
    """A row count and the sum of one measure per group. The sum is null if all of a group's values are null."""

    group_by: Sequence[str]
    measure: str
    count_as: str = "row_count"
    sum_as: str = "total"

    def __post_init__(self) -> None:
        object.__setattr__(self, "group_by", parse_column_names(self.group_by))

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame."""
        return df.groupBy(*map(quote, self.group_by)).agg(
            F.count("*").alias(self.count_as),
            F.sum(column(self.measure)).alias(self.sum_as),
        )

    def advance(self, summary: DataFrame | None, signed_rows: DataFrame) -> DataFrame:
        """Incrementally update a summary with the output of `to_signed_rows`, dropping groups that become empty.

        `summary` is a previous result of this method, or None on the first run. It also tracks `measured_rows`,
        so that a sum reverts to null when its last non-null value is retracted. Integer and decimal sums stay exact.
        """
        group_cols = [quote(name) for name in self.group_by]
        sign, measure = F.col(SIGN), column(self.measure)
        deltas = signed_rows.select(
            *group_cols,
            sign.alias(self.count_as),
            (sign * measure).alias(self.sum_as),
            F.when(measure.isNotNull(), sign).otherwise(0).alias(MEASURED_ROWS),
        )
        if summary is not None:
            deltas = deltas.unionByName(summary.select(*map(quote, deltas.columns)))
        totals = deltas.groupBy(*group_cols).agg(
            F.sum(column(self.count_as)).alias(self.count_as),
            F.when(F.sum(MEASURED_ROWS) > 0, F.sum(column(self.sum_as))).alias(
                self.sum_as
            ),
            F.sum(MEASURED_ROWS).alias(MEASURED_ROWS),
        )
        return totals.filter(column(self.count_as) > 0)
