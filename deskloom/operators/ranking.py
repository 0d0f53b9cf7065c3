"""Top-N and bottom-N row selection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskloom.operators.latest import top_n_per_key


def top_and_bottom(df: DataFrame, rank: Column, key: str, n: int) -> DataFrame:
    """Return the first `n` rows by ascending `rank` as tier `top` and the last `n` as `bottom`.

    A row that qualifies for both tiers appears only in `top`. The unique `key` breaks ties, and
    `place` counts from the tier's end of the order. Each partition emits at most `n` rows per
    tier, which avoids a global sort.
    """

    def select_tier(tier: str, *order_by: Column) -> DataFrame:
        row_number = F.row_number().over(Window.orderBy(*order_by))
        tier_df = df.orderBy(*order_by).limit(n)
        return tier_df.select(F.lit(tier).alias("tier"), row_number.alias("place"), "*")

    tiers = select_tier("top", rank.asc(), F.asc(key)).unionByName(
        select_tier("bottom", rank.desc(), F.desc(key))
    )
    top_first = F.col("tier") != "top"
    return top_n_per_key(tiers, [key], [top_first], 1, "_choice").drop("_choice")
