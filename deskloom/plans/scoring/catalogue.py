"""Read the product list and format the catalogue text included in every scoring prompt."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskloom.functions.csv_text import without_missing_marks
from deskloom.sources import filesystem
from deskloom.sources.tables import SCHEMAS, empty_table

# Longer lists exceed any model's context window, so reject them before building prompts.
MAX_PROMPT_PRODUCTS = 20_000


def read_products(
    spark: SparkSession,
    path: str | None,
    name_column: str = "product_name",
    category_column: str = "category",
) -> DataFrame:
    """Read products from Parquet or a `.csv` file; return an empty table if `path` is missing."""
    if path is None or not filesystem.exists(spark, path):
        return empty_table(spark, SCHEMAS["products"])
    if not path.lower().endswith(".csv"):
        schema = f"line_no bigint, `{name_column}` string, `{category_column}` string"
        return (
            spark.read.schema(schema)
            .parquet(path)
            .toDF("line_no", "product_name", "category")
        )
    # A multi-line CSV file is read by a single task, so the generated IDs preserve line order.
    return spark.read.csv(path, header=True, multiLine=True, escape='"').select(
        F.monotonically_increasing_id().alias("line_no"),
        without_missing_marks(F.col(f"`{name_column}`")).alias("product_name"),
        without_missing_marks(F.col(f"`{category_column}`")).alias("category"),
    )


def catalogue_row(products: DataFrame) -> DataFrame:
    """Aggregate named products into one row: their count and a line per product in source order."""
    line = F.format_string(
        "  - %s (%s)", "product_name", F.coalesce("category", F.lit("nan"))
    )
    lines = F.sort_array(F.collect_list(F.struct("line_no", line.alias("line"))))[
        "line"
    ]
    return products.dropna(subset="product_name").agg(
        F.count("*").alias("product_count"),
        F.array_join(lines, "\n").alias("catalogue"),
    )


def catalogue_text(products: DataFrame, max_products: int = MAX_PROMPT_PRODUCTS) -> str:
    """Collect the catalogue text to the driver for use as a literal in prompts."""
    named_products = products.dropna(subset="product_name")
    count, text = catalogue_row(named_products.limit(max_products + 1)).first()
    if count > max_products:
        raise ValueError(f"a prompt cannot carry more than {max_products} products")
    return text
