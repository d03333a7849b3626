"""Split CSV files into records in parallel, with support for multiline quoted fields.

Files are read line by line, with one task per input split. Whether a line break is inside quotes depends on all
preceding lines, so each split is evaluated for both initial states: outside and inside quotes. One summary row per
split is then used to resolve the actual state. Line breaks inside quotes are preserved exactly.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    replace,
    rlike,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.operators.lookup import lookup
from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.sources.layouts import ExtractError
from tallyhouse.sources.scratch import stage

# A quote is an opening quote only at the start of a field. Anywhere else it is a literal character.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"^(?:{_FIELD_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"

_INITIAL_QUOTE_STATES = {"outside": False, "inside": True}
_QUOTE_STATE_COLUMNS = ("open_before", "open_after", "begun")


def split_fields(record_col: str) -> Column:
    """Split a CSV record into an array of field values. Stray quotes are kept as literal text."""
    fields = regexp_extract_all(
        concat(lit(","), record_col), lit(f",({_FIELD_PATTERN})")
    )

    def unquote(field: Column) -> Column:
        quoted, suffix = (
            regexp_extract(field, rf'(?s)^({_OPEN_QUOTE_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unquoted = concat(replace(substr(quoted, lit(2)), lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    return when(col(record_col).contains('"'), transform(fields, unquote)).otherwise(
        split(record_col, ",")
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder as ``(row_no, file_name, record_text, is_header)`` records, skipping empty lines.

    Records are numbered from 1, by file name and position. A header's number is one less than that of its file's
    first data record.
    """
    lines_df = _read_lines_with_quote_states(spark, path)
    joined_df = lookup(
        lines_df,
        _resolve_split_states(lines_df),
        ["file_name", "split"],
        "inner",
        ["counter"],
    )
    resolved_df = joined_df.selectExpr(
        "file_name",
        "struct(split, counter, value) AS line",
        *(
            f"if(enters_inside, {name}_inside, {name}_outside) AS {name}"
            for name in _QUOTE_STATE_COLUMNS
        ),
        "earlier_in_file",
        "earlier_files",
    ).filter(r"open_before OR line.value NOT IN ('', '\r')")
    record_keys = ["row_no", "file_name", "is_header"]
    numbered_df = resolved_df.selectExpr(
        "*",
        "earlier_files + earlier_in_file + begun - 1 AS row_no",
        "earlier_in_file + begun = 1 AS is_header",
    )
    # Only multiline records need another shuffle.
    single_line_df = numbered_df.filter("NOT (open_before OR open_after)").selectExpr(
        *record_keys, "line.value AS text"
    )
    multiline_groups = numbered_df.filter("open_before OR open_after").groupBy(
        record_keys
    )
    records_df = single_line_df.union(
        multiline_groups.agg(
            expr(r"array_join(array_sort(collect_list(line)).value, '\n')")
        )
    )
    text_expr = (
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text) AS record_text"
    )
    return records_df.selectExpr("row_no", "file_name", text_expr, "is_header")


def _accumulate_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote state transitions into cumulative states over ``window``, for both initial states.

    Each row preserves the state, toggles it, or resets it to a fixed value. The cumulative state is therefore the
    value of the last reset, inverted once for each toggle since.
    """
    outside = col("open_after_outside")
    inside = col("open_after_inside")
    parity_df = df.withColumn(
        "_flipped", count_if(outside & ~inside).over(window) % 2 == 1
    )
    last_reset = last(
        when(outside == inside, outside != col("_flipped")), ignorenulls=True
    ).over(window)
    states = {
        f"open_after_{state}": coalesce(last_reset, lit(initial)) != col("_flipped")
        for state, initial in _INITIAL_QUOTE_STATES.items()
    }
    return parity_df.withColumns(states).drop("_flipped")


def _read_lines_with_quote_states(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their quote state and running record count within the split, for both initial states."""
    has_quote = col("value").contains('"')
    unclosed_pattern = lit(_ENDS_IN_QUOTES_PATTERN)
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        expr("_metadata.file_path AS file_name"),
        expr("_metadata.file_block_start AS split"),
        monotonically_increasing_id().alias("counter"),
        (has_quote & rlike("value", unclosed_pattern)).alias("open_after_outside"),
        (~has_quote | rlike(concat(lit('"'), "value"), unclosed_pattern)).alias(
            "open_after_inside"
        ),
    )
    split_window = Window.partitionBy("file_name", "split").orderBy("counter")
    previous_states = {
        f"open_before_{state}": lag(f"open_after_{state}", 1, initial).over(
            split_window
        )
        for state, initial in _INITIAL_QUOTE_STATES.items()
    }
    is_non_empty = ~col("value").isin("", "\r")
    record_counts = {
        f"begun_{state}": count_if(is_non_empty & ~col(f"open_before_{state}")).over(
            split_window
        )
        for state in _INITIAL_QUOTE_STATES
    }
    return stage(
        _accumulate_quote_states(lines_df, split_window)
        .withColumns(previous_states)
        .withColumns(record_counts)
    )


def _resolve_split_states(lines_df: DataFrame) -> DataFrame:
    """Return each split's initial quote state and its record offsets within its file and from preceding files."""
    final_state = max_by(
        struct(
            *(
                f"{name}_{state}"
                for name in ("open_after", "begun")
                for state in _INITIAL_QUOTE_STATES
            )
        ),
        "counter",
    )
    splits_df = (
        lines_df.groupBy("file_name", "split")
        .agg(final_state.alias("last"))
        .select("file_name", "split", "last.*")
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    starts_in_quotes = lag("open_after_outside", 1, False).over(file_window)
    resolved_df = _accumulate_quote_states(splits_df, file_window).withColumn(
        "enters_inside", starts_in_quotes
    )
    record_count = expr("if(enters_inside, begun_inside, begun_outside)")
    is_truncated = col("open_after_outside") & lead("split").over(file_window).isNull()
    offsets_df = resolved_df.withColumns(
        {
            "earlier_in_file": F.sum(record_count).over(file_window) - record_count,
            "is_cut_short": is_truncated,
        }
    )

    global_window = BlockedWindow(["input"], ["file_name", "split"])
    blocks_df = global_window.split(offsets_df.withColumn("input", lit(0)))
    if truncated_split := blocks_df.filter("is_cut_short").first():
        raise ExtractError(f"{truncated_split.file_name} ends inside a quoted field")
    # Exclude headers from the running count across files.
    start_offset, end_offset = (
        greatest(col("earlier_in_file") + count - 1, lit(0))
        for count in (0, record_count)
    )
    totals_df = global_window.with_running_total(
        blocks_df, end_offset - start_offset, "so_far", "in_all"
    )
    file_offset = (col("so_far") - end_offset).alias("earlier_files")
    return stage(
        totals_df.select(
            "file_name", "split", "enters_inside", "earlier_in_file", file_offset
        )
    )
