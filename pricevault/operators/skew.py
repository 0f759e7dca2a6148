"""Salted joins that handle hot keys regardless of the session's adaptive query execution settings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricevault.operators.sizing import fits_broadcast
from pricevault.sources.scratch import materialize_measured

HOT_GROUP_SETTING = "spark.pricevault.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 250_000

# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
_MAX_HOT_KEYS = 1000
_OUTPUT_ROWS_PER_TASK = 10_000_000


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(_DEFAULT_HOT_GROUP_ROWS))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The values of a join key that have more rows than ``spark.pricevault.hotGroupRows``, a thousand at most.

    Null may be one of them. It matches nothing, yet an outer or anti join would send all its rows to one task.
    """

    values: tuple = ()

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys by counting rows per key. Only the key column is read."""
        return cls.among(df.groupBy(key).count(), key, "count")

    @classmethod
    def before_join(cls, df: DataFrame, lookup_df: DataFrame, key: str) -> HotKeys:
        """Like ``of``, but skip the count and return no hot keys if Spark will broadcast ``lookup_df``."""
        return cls() if fits_broadcast(lookup_df) else cls.of(df, key)

    @classmethod
    def among(cls, counts_df: DataFrame, key: str, count_col: str) -> HotKeys:
        """Detect hot keys from the precomputed per-key counts in ``count_col``."""
        hot_keys_df = counts_df.filter(
            f"{count_col} > {get_hot_key_threshold(counts_df)}"
        )
        return cls(
            tuple(
                row[key]
                for row in hot_keys_df.select(key, count_col)
                .orderBy(F.desc(count_col))
                .take(_MAX_HOT_KEYS)
            )
        )

    def salted(self, df: DataFrame, key: str, salt_by: str) -> DataFrame:
        """Add a ``_salt`` column that buckets rows with hot or null keys by a hash of ``salt_by``."""
        salt = F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df))).cast(
            "int"
        )
        return df.withColumn(
            "_salt",
            F.when(F.isnull(key) | F.col(key).isin(*self.values), salt).otherwise(0),
        )

    def copied(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's rows once per ``_salt`` value."""
        max_salt = F.when(
            F.col(key).isin(*self.values), get_shuffle_partitions(lookup_df) - 1
        ).otherwise(0)
        return lookup_df.withColumn("_salt", F.explode(F.sequence(F.lit(0), max_salt)))

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        on: str | Sequence[str],
        salt_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to a lookup table with few rows per key, salting the hot values of the first join key.

        ``how`` may be any join type that drops unmatched rows of ``lookup_df``.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if not self.values:
            return df.join(lookup_df, join_keys, how)
        salted_df = self.salted(df, join_keys[0], salt_by)
        return salted_df.join(
            self.copied(lookup_df, join_keys[0]), [*join_keys, "_salt"], how
        ).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Detect hot values of the first join key in ``df``, then join with ``HotKeys.join``."""
    key = on if isinstance(on, str) else on[0]
    return HotKeys.before_join(df, lookup_df, key).join(df, lookup_df, on, salt_by, how)


@dataclass(frozen=True)
class FanOutJoin:
    """A many-to-many join partitioned according to its output row count.

    Spark sizes and splits tasks by input bytes, which is a poor predictor of the cost of such a join.
    """

    rows: int
    hot: HotKeys

    def join(
        self,
        larger_df: DataFrame,
        smaller_df: DataFrame,
        join_keys: Sequence[str],
        salt_by: str,
    ) -> DataFrame:
        """Inner-join the two sides, salting the hot values of the first join key if the output is large."""
        if self.rows <= get_hot_key_threshold(larger_df):
            return larger_df.join(smaller_df, list(join_keys))
        num_partitions = max(
            get_shuffle_partitions(larger_df), self.rows // _OUTPUT_ROWS_PER_TASK
        )
        salted_dfs = self.hot.salted(larger_df, join_keys[0], salt_by), self.hot.copied(
            smaller_df, join_keys[0]
        )
        larger_df, smaller_df = (
            df.repartition(num_partitions, *join_keys, "_salt") for df in salted_dfs
        )
        return larger_df.join(smaller_df, [*join_keys, "_salt"]).drop("_salt")


def materialize_counts(
    counts_df: DataFrame, key: str, count_col: str
) -> tuple[DataFrame, HotKeys]:
    """Materialize per-key counts and return them with their hot keys. No extra job runs if no key is hot."""
    materialized_df, metrics = materialize_measured(
        counts_df, most=f"coalesce(max({count_col}), 0)"
    )
    return materialized_df, (
        HotKeys.among(materialized_df, key, count_col)
        if metrics["most"] > get_hot_key_threshold(counts_df)
        else HotKeys()
    )
