"""Parse delimited text with a preamble, a header and a footer using Spark's built-in functions.

Spark's CSV source cannot skip a preamble or a footer, and it maps the columns of all files by position. This module
resolves columns by name from each file's own header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demarc.folders import escape_glob
from demarc.functions.codes import split_on
from demarc.functions.pages import decode_utf8
from demarc.operators.joins import (
    broadcast_if_small,
    lookup_join,
    union_by_name,
    materialize_lookup,
    total_bytes_expr,
)
from demarc.workspace import checkpoint, save_with_metrics

RECORDS_PER_CHUNK = 10_000


@dataclass(frozen=True)
class Layout:
    """Format options for a delimited file. Empty lines after the preamble are ignored; fields cannot span lines."""

    separator: str = ";"
    preamble_lines: int = 2
    has_footer: bool = True
    null_values: tuple[str, ...] = ("", "NA")


def parse_files(
    files: DataFrame, headers: Column, layout: Layout = Layout()
) -> DataFrame:
    """Parse the UTF-8 ``content`` of stored files. Lines are repartitioned in chunks to parallelize large files.

    A standalone file with a ``location`` instead of content is read in splits and produces the same rows.
    ``headers`` is the array of required column names. Each output row has the file's other columns and:

    - ``status``: ``unreadable``, ``too_short``, ``missing_column`` or ``ok``
    - the 1-based ``record_no`` and the raw ``line``; a file without records gets a single row where both are null
    - ``is_rejected``: whether the record has more fields than the header
    - ``fields``: the record's values in the order of ``headers``
    """
    if "location" not in files.columns:
        return _parse_contents(files, headers, layout)
    inline_rows = _parse_contents(
        files.where("location IS NULL").drop("location"), headers, layout
    )
    external_files = (
        files.where("location IS NOT NULL")
        .drop("content")
        .withColumnRenamed("location", "path")
    )
    if not (
        paths := [
            escape_glob(row.url)
            for row in external_files.select("url").distinct().collect()
        ]
    ):
        return inline_rows
    records, file_statuses = _parse_lines(
        _read_numbered_lines(files.sparkSession, paths), headers, layout, external_files
    )
    without_records = file_statuses.where(
        f"status <> 'ok' OR n_lines = {1 + layout.has_footer}"
    )
    without_records = _extract_fields(
        without_records.withColumn("line", F.lit(None).cast("string")), layout
    )
    return inline_rows.union(
        union_by_name(records, without_records).select(*inline_rows.columns)
    )


def read_delimited(
    spark: SparkSession,
    paths: Sequence[str],
    headers: Sequence[str],
    layout: Layout = Layout(),
) -> tuple[DataFrame, DataFrame]:
    """Parse files like ``parse_files``, but read them directly from ``paths`` using Spark's input splits.

    Returns the records, with their ``path`` and ``line_no``, and the ``path`` and ``status`` of the unusable files.
    """
    records, file_statuses = _parse_lines(
        _read_numbered_lines(spark, paths), F.lit(list(headers)), layout
    )
    return (
        records.select("path", "line_no", "record_no", "line", "is_rejected", "fields"),
        file_statuses.where("status <> 'ok'").select("path", "status"),
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields. A field may be double-quoted, with embedded quotes escaped by doubling."""
    escaped_separator = re.escape(separator)
    field_pattern = (
        f'("[^"]*+(?:""[^"]*+)*+"|[^{escaped_separator}]*+){escaped_separator}'
    )
    unquoted = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(separator)), F.lit(field_pattern)),
        lambda text: F.when(
            text.like('"%"'),
            F.replace(
                F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
            ),
        ).otherwise(text),
    )
    return F.when(line.contains('"'), unquoted).otherwise(split_on(line, separator))


def _parse_contents(files: DataFrame, headers: Column, layout: Layout) -> DataFrame:
    file_columns = [name for name in files.columns if name != "content"]
    n_header_footer_lines = 1 + layout.has_footer
    lines = files.select(
        *file_columns,
        F.split(decode_utf8(F.col("content")), r"\r?\n|\r\z").alias("lines"),
    ).withColumn(
        "lines",
        F.expr(
            f"array_remove(slice(lines, {layout.preamble_lines + 1}, size(lines)), '')"
        ),
    )
    with_status = _resolve_header_positions(
        lines, F.get("lines", 0), headers, layout
    ).withColumn(
        "status",
        _file_status(F.isnull("lines"), F.size("lines") < n_header_footer_lines),
    )
    n_records = f"(size(lines) - {n_header_footer_lines})"
    chunk_starts = f"if(status = 'ok' AND {n_records} > 0, sequence(0, {n_records} - 1, {RECORDS_PER_CHUNK}), null)"
    chunks = with_status.selectExpr(
        "*", f"explode_outer({chunk_starts}) AS start"
    ).selectExpr(
        "* EXCEPT (header, lines)",
        f"slice(lines, start + 2, least({RECORDS_PER_CHUNK}, {n_records} - start)) AS chunk",
    )
    records = chunks.repartition(*file_columns, "start").selectExpr(
        "*", "posexplode_outer(chunk) AS (place, line)"
    )
    return _extract_fields(records, layout).selectExpr(
        *file_columns,
        "status",
        "bigint(start + place + 1) AS record_no",
        "line",
        "is_rejected",
        "fields",
    )


def _parse_lines(
    lines: DataFrame, headers: Column, layout: Layout, files: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse the output of ``_read_numbered_lines`` into records and one status row per file.

    If ``files`` is given, its columns are joined to both results on ``path``.
    """
    after_preamble = f"line_no > {layout.preamble_lines}"
    file_stats = lines.groupBy("path").agg(
        F.expr("bool_and(is_valid_utf8(line)) AS is_text"),
        F.expr(f"count_if({after_preamble}) AS n_lines"),
        F.expr(
            f"min(struct(line_no, rank, line)) FILTER (WHERE {after_preamble}) AS head"
        ),
        F.expr(
            f"max(line_no) FILTER (WHERE {after_preamble}) - {int(layout.has_footer)} AS last_record"
        ),
    )
    if files is not None:
        file_stats = lookup_join(files, file_stats, "path").fillna({"n_lines": 0})
    status = _file_status(~F.col("is_text"), F.col("n_lines") < 1 + layout.has_footer)
    statuses = _resolve_header_positions(
        file_stats, F.col("head.line"), headers, layout
    ).withColumn("status", status)
    statuses, metrics = save_with_metrics(statuses, n_bytes=total_bytes_expr(statuses))
    valid_files = broadcast_if_small(
        statuses.where("status = 'ok'"), metrics["n_bytes"]
    )
    records = lookup_join(lines, valid_files, "path", "inner").where(
        "line_no > head.line_no AND line_no <= last_record"
    )
    return (
        _extract_fields(records, layout).withColumn(
            "record_no", F.expr("rank - head.rank")
        ),
        statuses,
    )


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file's non-empty lines, with their ``line_no`` among all lines and ``rank`` among non-empty lines.

    Both are derived from per-split line counts, relying on row IDs being consecutive within a split.
    """
    split_keys = ["path", "split"]
    lines = checkpoint(
        spark.read.text(list(paths), lineSep="\n").selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS line_no",
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
    )
    numbered = non_empty = lines.where("line <> ''").withColumn(
        "rank", F.monotonically_increasing_id()
    )
    for df, name in ((lines, "line_no"), (non_empty, "rank")):
        split_stats = df.groupBy(*split_keys).agg(
            F.count("*").alias("n_lines"), F.max(name).alias("last_id")
        )
        running_total = F.sum("n_lines").over(
            Window.partitionBy("path").orderBy("split")
        )
        offsets = materialize_lookup(
            split_stats.select(
                *split_keys, (running_total - F.col("last_id")).alias("shift")
            )
        )
        numbered = (
            lookup_join(numbered, offsets, split_keys)
            .withColumn(name, F.col(name) + F.col("shift"))
            .drop("shift")
        )
    return numbered


def _resolve_header_positions(
    files: DataFrame, header_line: Column, headers: Column, layout: Layout
) -> DataFrame:
    """Add the header's field count as ``width`` and the 1-based positions of ``headers`` as ``places`` (0 if missing)."""
    positions = F.transform(
        headers, lambda name: F.array_position("header", name).cast("int")
    )
    if not layout.preamble_lines:
        header_line = F.ltrim(header_line, F.lit("\N{BYTE ORDER MARK}"))
    with_header = files.withColumn(
        "header", split_fields(header_line, layout.separator)
    )
    return with_header.withColumns({"width": F.size("header"), "places": positions})


def _file_status(unreadable: Column, too_short: Column) -> Column:
    return (
        F.when(unreadable, "unreadable")
        .when(too_short, "too_short")
        .when(F.array_min("places") > 0, "ok")
        .otherwise("missing_column")
    )


def _extract_fields(records: DataFrame, layout: Layout) -> DataFrame:
    selected_fields = F.expr("transform(places, place -> get(parts, place - 1))")
    return records.withColumn(
        "parts", split_fields(F.col("line"), layout.separator)
    ).withColumns(
        {
            "is_rejected": F.expr("array_size(parts) > width"),
            "fields": F.transform(
                selected_fields,
                lambda text: F.when(~text.isin(*layout.null_values), text),
            ),
        }
    )
