"""Split files that each contain one large JSON array into individual objects in parallel.

Files are read in chunks delimited by closing braces, with one task per input split. A running quote count identifies
braces inside string literals, and the nesting depth identifies which of the remaining braces close an array element.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyhouse.operators.ordered import BlockedWindow
from tallyhouse.sources.layouts import ExtractError
from tallyhouse.sources.scratch import stage


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, place, record_text)`` for each object, where ``place`` is its 0-based index in the file."""
    chunks_df = spark.read.text(path, lineSep="}").selectExpr(
        "value",
        "_metadata.file_path AS file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS counter) AS position",
    )
    file_window = BlockedWindow(["file_name"], ["position"])

    def add_running_total(
        blocks_df: DataFrame, value_expr: str, output_col: str
    ) -> DataFrame:
        return stage(
            file_window.with_running_total(
                blocks_df, expr(value_expr), output_col, "_overall"
            ).drop("_overall")
        )

    without_escapes = r"regexp_replace(value, r'(?s)\\.', '')"
    quote_count = f"""regexp_count({without_escapes}, '"')"""
    quote_counts_df = add_running_total(
        file_window.split(chunks_df), quote_count, "quotes"
    )

    normalized_chunk = f"""concat(if((quotes - {quote_count}) % 2 = 1, '"', ''), {without_escapes}, '}}')"""
    without_strings = f"""regexp_replace({normalized_chunk}, '"[^"]*+"?', '')"""
    depth_delta = rf"regexp_count({without_strings}, r'[\[{{]') - regexp_count({without_strings}, r'[\]}}]')"
    ends_object = "int(depth = 1 AND quotes % 2 = 0)"
    object_counts_df = add_running_total(
        add_running_total(quote_counts_df, depth_delta, "depth"), ends_object, "ended"
    )

    text = expr(
        "array_join(array_sort(collect_list(struct(position, value))).value, '}') AS text"
    )
    segments_df = stage(
        object_counts_df.groupBy(
            "file_name", expr(f"ended - {ends_object} AS place")
        ).agg(text)
    )
    _require_complete_arrays(segments_df)
    objects_df = segments_df.filter("contains(text, '{')")
    return objects_df.selectExpr(
        "file_name",
        "place",
        "concat(substr(text, instr(text, '{')), '}') AS record_text",
    )


def _require_complete_arrays(segments_df: DataFrame) -> None:
    """Validate that each file's last segment closes the array and that every other segment starts an object."""
    is_object = r"text RLIKE if(place = 0, r'^\s*\[\s*\{', r'^\s*,\s*\{')"
    is_array_end = r"text RLIKE if(place = 0, r'^\s*\[\s*\]\s*\z', r'^\s*\]\s*\z')"
    is_complete = expr(
        f"count_if(NOT {is_object}) = 1 AND max_by({is_array_end}, place) AS is_whole"
    )
    if (
        malformed_file := segments_df.groupBy("file_name")
        .agg(is_complete)
        .filter("NOT is_whole")
        .first()
    ):
        raise ExtractError(
            f"{malformed_file.file_name} is not one whole array of objects"
        )
