"""Per-key deduplication, latest-record and top-N operators.

All of these reduce each input partition before the shuffle, so a hot key contributes only a few
rows per partition.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType
from pyspark.sql.streaming.state import GroupState

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampNTZType)
# IDs that differ only in this many low bits share one state store entry and one Python call.
_STATE_BLOCK_BITS = 9


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key in the given order, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def get_latest_records(
    rows: DataFrame, key: Sequence[str], *version_cols: str
) -> DataFrame:
    """Return the row with the highest version per key. Ties are assumed to be duplicates."""
    value_fields = [field for field in rows.schema if field.name not in key]
    if len(version_cols) == 1 and all(
        isinstance(f.dataType, _FIXED_WIDTH) for f in value_fields
    ):
        # Fixed-width values allow a hash aggregate, which avoids a sort.
        latest_values = [
            F.max_by(field.name, version_cols[0]).alias(field.name)
            for field in value_fields
        ]
        return rows.groupBy(*key).agg(*latest_values)
    return top_n_per_key(
        rows, key, [F.desc(name) for name in version_cols], 1, "_place"
    ).drop("_place")


def deduplicate_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Keep one row per key, assuming that rows with the same key are identical."""
    return top_n_per_key(rows, key, key, 1, "_place").drop("_place")


def repeated_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return the keys that appear in more than one row."""
    return rows.groupBy(*key).count().where("count > 1").select(*key)


def stream_value_changes(rows: DataFrame) -> DataFrame:
    """Track the latest string `value` per `id` by `version`; `id` and `version` are longs.

    Each micro-batch emits the `change` in the number of IDs with each `value`. The latest values
    are kept in Spark's state store, so a batch only updates the IDs it contains.
    """

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (
            pdf.sort_values("version").drop_duplicates("id", keep="last")
            for pdf in batches
        )

    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = (
            {key: tuple(rest) for key, *rest in zip(*state.get)} if state.exists else {}
        )
        changes = Counter()
        for pdf in batches:
            for key, version, value in zip(pdf["id"], pdf["version"], pdf["value"]):
                if key in latest:
                    if version <= latest[key][0]:
                        continue
                    changes[latest[key][1]] -= 1
                changes[value] += 1
                latest[key] = version, value
        if changes:
            state.update((list(latest), *map(list, zip(*latest.values()))))
            yield pd.DataFrame(changes.items(), columns=["value", "change"])

    deduped = rows.mapInPandas(deduplicate_batches, rows.schema)
    blocks = deduped.withColumn("block", F.shiftright("id", _STATE_BLOCK_BITS)).groupBy(
        "block"
    )
    state_schema = "ids array<long>, versions array<long>, texts array<string>"
    return blocks.applyInPandasWithState(
        update_state, "value string, change long", state_schema, "append", "NoTimeout"
    )
