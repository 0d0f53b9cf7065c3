"""Parse CSV files into raw records.

Both parsers return one row per data `record`, with its zero-based `position` and the file's
`header` fields. A file with no data records, or with malformed quoting (`broken`), produces a
single row with a null record.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskloom.functions.csv_text import (
    csv_fields,
    split_csv_records,
    ends_in_quotes,
    is_csv_record,
)
from deskloom.functions.text import null_to_empty
from deskloom.operators.ordering import running_total
from deskloom.sources.workspace import materialize

_LINE_COLUMNS = ("block", "line_order", "line")


def parse_records_from_texts(files: DataFrame) -> DataFrame:
    """Parse records from files whose full contents are in `file_text`."""
    records = F.col("records")
    data_records = F.when(~F.col("broken"), F.slice(records, 2, F.size(records)))
    return (
        files.withColumn("records", split_csv_records(null_to_empty("file_text")))
        .withColumn("header", csv_fields(F.get(records, 0)))
        .withColumn(
            "broken",
            ~is_csv_record(null_to_empty(F.try_element_at(records, F.lit(-1)))),
        )
        .select("*", F.posexplode_outer(data_records).alias("position", "record"))
        .drop("file_text", "records")
    )


def parse_records_from_lines(lines: DataFrame, sizes: DataFrame) -> DataFrame:
    """Parse files of any size from the output of `folders.read_lines` and `read_sizes`.

    A line break ends a record unless it is inside quotes, which depends on all preceding text.
    Each block is evaluated for both initial quote states, then resolved using per-block summaries.
    """
    file_cols = [name for name in lines.columns if name not in _LINE_COLUMNS]
    terminated_lines = _with_last_line_terminated(
        materialize(_with_record_ends(lines, file_cols)), sizes, file_cols
    )
    content_lines = terminated_lines.filter(r"ends = 0 OR line NOT IN ('', '\r')")
    numbered_lines = running_total(
        content_lines, "ends", "line_order", F.col("block"), file_cols
    )

    record_index = F.col("running") - F.col("ends")
    # Lines after the last record boundary belong to an unterminated quote and are not collected.
    record_lines = F.collect_list(
        F.when(record_index < F.col("total"), F.struct(*_LINE_COLUMNS))
    )
    record_text = F.regexp_replace(
        F.array_join(F.sort_array(record_lines)["line"], "\n"), r"\r\z", ""
    )
    records = materialize(
        numbered_lines.groupBy(*file_cols, (record_index - 1).alias("position")).agg(
            record_text.alias("record")
        )
    )
    record = F.col("record")
    file_summaries = records.groupBy(*file_cols).agg(
        F.max(F.when(F.col("position") == -1, record)).alias("header"),
        F.bool_or((record == "") | ~is_csv_record(record)).alias("broken"),
    )
    files = (
        lines.select(*file_cols)
        .distinct()
        .join(file_summaries, file_cols, "left")
        .fillna(False, "broken")
    )
    data_records = records.filter("position >= 0").withColumn("broken", F.lit(False))
    return files.withColumn("header", csv_fields(F.col("header"))).join(
        data_records, [*file_cols, "broken"], "left"
    )


def _with_last_line_terminated(
    lines: DataFrame, sizes: DataFrame, file_cols: list[str]
) -> DataFrame:
    """Treat a final line with no LF as CRLF-terminated, so its own trailing CR is preserved.

    The reader strips LFs, so a missing one is detected by size: with a final LF, the line lengths
    add up to the file size, apart from an optional three-byte BOM.
    """
    line_position = F.struct("block", "line_order")
    file_totals = lines.groupBy(*file_cols).agg(
        F.sum(F.octet_length("line") + 1).alias("line_bytes"),
        F.max(line_position).alias("last"),
    )
    unterminated_files = file_totals.join(sizes, file_cols).filter(
        "(file_bytes - line_bytes) % 3 <> 0"
    )
    joined_df = lines.join(
        materialize(unterminated_files.select(*file_cols, "last").distinct()),
        file_cols,
        "left",
    )
    line = F.when(
        line_position == F.col("last"), F.concat("line", F.lit("\r"))
    ).otherwise(F.col("line"))
    return joined_df.withColumn("line", line).drop("last")


def _with_record_ends(lines: DataFrame, file_cols: list[str]) -> DataFrame:
    """Add an `ends` column: 1 if the line ends outside quotes, otherwise 0."""
    line = F.col("line")
    block_cols = [*file_cols, "block"]
    transitions = {
        "from_outside": ends_in_quotes(line).cast("int"),
        "from_inside": ends_in_quotes(F.concat(F.lit('"'), line)).cast("int"),
    }
    line_states = _accumulate_quote_state(
        lines.withColumns(transitions),
        Window.partitionBy(*block_cols).orderBy("line_order"),
    )
    block_summaries = line_states.groupBy(*block_cols).agg(
        *[F.max_by(c, "line_order").alias(c) for c in transitions]
    )
    file_window = Window.partitionBy(*file_cols).orderBy("block")
    block_start_states = _accumulate_quote_state(block_summaries, file_window).select(
        *block_cols,
        F.lag("from_outside", default=0).over(file_window).alias("starts_inside")
    )
    ends_record = F.expr("1 - if(starts_inside = 1, from_inside, from_outside) AS ends")
    return line_states.join(block_start_states, block_cols).select(
        *lines.columns, ends_record
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state after each row, for both possible initial states.

    Each transition preserves the state, toggles it, or resets it to a constant. The cumulative
    state is therefore the value of the last reset, inverted once for each subsequent toggle.
    """
    from_outside, from_inside, toggle_count = map(
        F.col, ("from_outside", "from_inside", "flips")
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside + toggle_count),
        ignorenulls=True,
    ).over(window)
    end_states = {
        name: (F.coalesce(last_reset, F.lit(initial_state)) + toggle_count) % 2
        for initial_state, name in enumerate(("from_outside", "from_inside"))
    }
    toggles_df = transitions.withColumn(
        "flips", F.count_if(from_outside > from_inside).over(window)
    )
    return toggles_df.withColumns(end_states).drop("flips")
