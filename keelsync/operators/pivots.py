"""A small list of sorted range boundaries, inlined in the query plan for lookups without a join."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from keelsync.functions.columns import prevent_pushdown

MAX_PIVOTS = 16_383
SORT_KEY = "_place"

_SAMPLES_PER_PIVOT = 256
_MAX_SAMPLES = 500_000
_MICROSECOND_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class Pivots:
    """Up to `MAX_PIVOTS` boundary rows, sorted by `SORT_KEY` and stored as literals.

    Using literals keeps them identical across plan branches and task retries.
    """

    def __init__(self, encoded_rows: Sequence[str], schema: StructType):
        self._encoded_rows = list(encoded_rows)
        self._schema = schema

    def __len__(self) -> int:
        return len(self._encoded_rows)

    @classmethod
    def of_all(cls, rows: DataFrame, limit: int = MAX_PIVOTS) -> Self | None:
        """Use every row as a pivot, or return None if there are more than `limit` rows."""
        limited_df = rows.limit(limit + 1).orderBy(SORT_KEY)
        json_rows = limited_df.select(
            F.to_json(F.struct("*"), _MICROSECOND_FORMAT_OPTIONS)
        ).collect()
        return (
            cls([row[0] for row in json_rows], rows.schema)
            if len(json_rows) <= limit
            else None
        )

    @classmethod
    def of_sample(cls, rows: DataFrame, row_count: int, num_pivots: int) -> Self:
        """Sample up to `num_pivots` pivots that split the rows into roughly equal-sized ranges."""
        num_ranges = min(num_pivots, MAX_PIVOTS) + 1
        fraction = min(
            1.0, min(num_ranges * _SAMPLES_PER_PIVOT, _MAX_SAMPLES) / max(row_count, 1)
        )
        sample_df = rows.sample(fraction, seed=0).agg(
            F.sort_array(F.collect_list(F.struct("*"))).alias("sample")
        )
        stride = F.ceil(F.size("sample") / num_ranges)
        pivot_rows = F.filter(
            "sample", lambda _, index: (index > 0) & (index % stride == 0)
        )
        encoded_rows = F.transform(
            pivot_rows, lambda row: F.to_json(row, _MICROSECOND_FORMAT_OPTIONS)
        )
        return cls(sample_df.select(encoded_rows).first()[0], rows.schema)

    def at(self, index: Column) -> Column:
        """Return the pivot row at the 0-based `index`, or null if it is out of range."""
        return F.get(self._array(self._encoded_rows), index)

    def locate(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column `name` with the number of pivots strictly less than each row's `SORT_KEY`.

        The binary search uses one projection per level, so it stays in whole-stage codegen.
        """
        node = F.lit(0)
        for level in reversed(range(len(self).bit_length())):
            midpoints = self._array(
                self._encoded_rows[2**level - 1 :: 2 ** (level + 1)]
            )
            goes_right = F.when(
                F.get(midpoints, node)[SORT_KEY] < F.col(SORT_KEY), 1
            ).otherwise(0)
            rows = rows.withColumn(name, node * 2 + goes_right)
            node = F.col(name)
        # A predicate pushed down through these projections would double in size at every level.
        return rows.withColumn(name, prevent_pushdown(node))

    def _array(self, encoded_rows: Sequence[str]) -> Column:
        json_array = F.lit(f"[{','.join(encoded_rows)}]")
        return F.from_json(
            json_array, ArrayType(self._schema), _MICROSECOND_FORMAT_OPTIONS
        )
