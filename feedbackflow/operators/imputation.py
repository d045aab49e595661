"""Fill missing numbers with the median of similar rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def impute_medians(df: DataFrame, columns: Sequence[str], group: str) -> DataFrame:
    """``df`` with null and NaN in ``columns`` replaced by the median of the known values of the same
    ``group``, or of all rows where the group is null or knows none.

    Medians are exact: the middle value or the mean of the two middle ones, truncated for whole
    numbers. Spark counts distinct values before it shuffles, so a large group costs no more than its
    distinct values. Repeated rows count each time and are kept.
    """
    types = {c: df.schema[c].dataType for c in columns}
    known = df.select(group, *[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c)
                               for c in columns])
    medians = [F.median(c).alias(f"_median_{c}") for c in columns]
    overall = known.agg(*medians).first()
    near = known.groupBy(F.col(group).alias("_group")).agg(*medians)
    return df.join(near, F.col(group) == F.col("_group"), "left").withColumns({
        c: F.coalesce(F.when(~F.isnan(F.col(c).cast("double")), F.col(c)),
                      F.col(f"_median_{c}").cast(types[c]),
                      F.lit(overall[f"_median_{c}"]).cast(types[c])) for c in columns
    }).select(*df.columns)
