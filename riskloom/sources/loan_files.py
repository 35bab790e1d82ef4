"""Validate raw loan CSV extracts and load the valid lines into a typed table.

Spark's CSV reader binds columns by position, repairs stray quotes and discards line numbers. These
files vary in column order and need per-line validation, so they are read as a DataFrame of
``file_name``, ``line_no`` and ``line_text`` and parsed with Spark's string functions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskloom.functions.values import array_literal
from riskloom.operators.ordering import with_row_number
from riskloom.operators.skew import lookup_join
from riskloom.runtime import (
    checkpoint,
    new_temp_path,
    repartition_if_small,
    checkpoint_to_parquet,
    write_table,
)
from riskloom.schema import LOAN_COLUMNS, NUMBER_COLUMNS, ROW_ID, TABLE_SCHEMAS
from riskloom.sources.versions import VersionedFolder

FILE = "file_name"
LINE = "line_no"
TEXT = "line_text"

# Field values that are parsed as null.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
# Validation statuses for data lines, in order of precedence.
VALIDATION_STATUSES = ("blank", "bad_header", "bad_shape", "bad_number", "accepted")

# row_id = file_no * _IDS_PER_FILE + line_no, so late-arriving lines still sort in file order.
_IDS_PER_FILE = 2**36
_FILE_NO = "file_no"

# Possessive quantifiers keep matching time linear, even on long malformed lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_CSV_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with line numbers. Large files are still split into blocks and read in parallel."""
    block_key = [FILE, "block"]
    lines = checkpoint(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias(FILE),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias(TEXT),
        )
    )
    cumulative_count = F.sum(F.count("*")).over(W.partitionBy(FILE).orderBy("block"))
    offsets = lines.groupBy(block_key).agg(
        (cumulative_count - F.max("serial")).alias("shift")
    )
    with_offsets = lookup_join(
        lines, checkpoint_to_parquet(offsets), block_key, "inner"
    )
    return with_offsets.select(
        FILE, (F.col("serial") + F.col("shift")).alias(LINE), TEXT
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if it has an unclosed or stray quote."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    simple_split = F.when(~line.contains('"'), F.split(line, ","))
    return simple_split.when(
        line.rlike(_VALID_CSV_LINE), F.transform(raw_fields, unquote)
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Check that each header lists exactly the loan columns. Return one row per file with any mismatches.

    ``places`` holds the zero-based field index of each loan column.
    """
    expected = array_literal(LOAN_COLUMNS, "string")
    names = F.col("names")
    header = F.lower(F.max(F.when(F.col(LINE) == 1, F.col(TEXT))))
    missing = F.array_except(expected, names)
    duplicates = F.filter(
        names, lambda name, index: F.array_position(names, name) <= index
    )
    return (
        lines.groupBy(FILE)
        .agg(
            F.coalesce(_fields(header), F.array()).alias("names"),
            (F.min(LINE) == 1).alias("has_header"),
        )
        .select(
            FILE,
            "has_header",
            ((F.size(missing) == 0) & (F.size(names) == len(LOAN_COLUMNS))).alias(
                "header_ok"
            ),
            missing.alias("absent_columns"),
            F.array_except(names, expected).alias("unknown_columns"),
            F.array_distinct(duplicates).alias("repeated_columns"),
            F.transform(expected, lambda name: F.array_position(names, name) - 1).alias(
                "places"
            ),
        )
    )


def parse_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join data lines to ``headers``, parse the loan columns and add the validation status as ``verdict``."""
    null_markers = ", ".join(map(repr, NULL_MARKERS))
    field_exprs = {
        name: F.expr(f"get(fields, int(places[{index}]))")
        for index, name in enumerate(LOAN_COLUMNS)
    }
    null_exprs = {
        name: F.expr(f"if({name} IN ({null_markers}), NULL, {name})")
        for name in LOAN_COLUMNS
    }
    # NaN is a safe sentinel for invalid numbers because no accepted line can contain it.
    cast_exprs = {
        name: F.expr(
            f"if({name} NOT RLIKE r'{_DECIMAL}', double('NaN'), double({name}))"
        )
        for name in NUMBER_COLUMNS
    }
    max_abs_value = F.expr(
        f"greatest({', '.join(f'abs({name})' for name in NUMBER_COLUMNS)})"
    )
    status = (
        F.when(F.col(TEXT).isNull() | (F.col(TEXT) == ""), "blank")
        .when(~F.col("header_ok"), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(len(LOAN_COLUMNS)), "bad_shape")
        .when(max_abs_value >= float("inf"), "bad_number")
        .otherwise("accepted")
    )
    return (
        lookup_join(
            repartition_if_small(lines.filter(F.col(LINE) != 1)),
            headers,
            [FILE],
            "inner",
            source=lines,
        )
        .withColumn("fields", _fields(F.col(TEXT)))
        .withColumns(field_exprs)
        .withColumns(null_exprs)
        .withColumns(cast_exprs)
        .withColumn("verdict", status)
        .drop("fields", "places")
    )


def count_lines_by_status(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return one row per file with ``header_ok`` and data line counts by validation status."""
    counts = [
        F.count_if(F.col("verdict") == status).alias(f"n_{status}")
        for status in VALIDATION_STATUSES
    ]
    per_file = (
        parse_lines(lines, headers)
        .groupBy(FILE)
        .agg(F.count("*").alias("n_lines"), *counts)
    )
    return headers.select(FILE, "header_ok").join(per_file, FILE, "left").fillna(0)


class LoanIngestor:
    """Incrementally ingest loan lines, quarantining invalid ones and accepting each at most once.

    Lines are keyed by file name and line number. Each load processes only lines not yet accepted, so
    late and corrected lines can arrive in any order and duplicates are skipped. Lines may arrive
    separately from their header, either before or after it. Each load is published atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Parse lines not previously accepted, and write accepted and rejected rows in one pass."""

        def write_version(path: str) -> None:
            files = write_table(self._delivered_files(lines), f"{path}/files")
            is_accepted = F.col("verdict") == "accepted"
            self._news(
                lines.select(FILE, LINE, TEXT).filter(F.col(TEXT) != ""), files
            ).select(
                is_accepted.alias("accepted"),
                FILE,
                LINE,
                F.when(~is_accepted, F.col("verdict")).alias("reason"),
                F.when(~is_accepted, F.col(TEXT)).alias(TEXT),
                (F.col(_FILE_NO) * _IDS_PER_FILE + F.col(LINE)).alias(ROW_ID),
                *LOAN_COLUMNS,
            ).write.partitionBy(
                "accepted"
            ).parquet(
                f"{path}/lines"
            )

        self._folder.publish(write_version)

    def accepted(self) -> DataFrame:
        """Return the typed records from all loads. ``row_id`` is unique and preserves order within a file."""
        return (
            self._lines().filter("accepted").select(ROW_ID, FILE, LINE, *LOAN_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Return every rejected version of lines not yet accepted, with the reason and raw text."""
        rejected = (
            self._lines().filter("NOT accepted").select(FILE, LINE, "reason", TEXT)
        )
        return (
            rejected.join(self.accepted(), [FILE, LINE], "left_anti")
            if self._loads()[1:]
            else rejected
        )

    def _loads(self) -> list[str]:
        return [self._folder.data_path(version) for version in self._folder.numbers()]

    def _lines(self, paths: Sequence[str] = ()) -> DataFrame:
        reader = self._spark.read.schema(
            f"{FILE} string, {LINE} bigint, reason string, {TEXT} string, "
            f"{TABLE_SCHEMAS['loan_records']}, accepted boolean"
        )
        return reduce(
            DataFrame.union,
            (reader.parquet(f"{path}/lines") for path in paths or self._loads()),
        )

    def _earlier_files(self) -> DataFrame:
        return self._spark.read.parquet(*(f"{path}/files" for path in self._loads()))

    def _delivered_files(self, lines: DataFrame) -> DataFrame:
        """Return each input file's stable file number and header, falling back to its last known header."""
        load_no = len(self._loads())
        header = F.struct("has_header", "load_no", "header_ok", "places").alias(
            "header"
        )
        files = (
            validate_headers(lines)
            .withColumn("load_no", F.lit(load_no))
            .select(FILE, header)
        )
        files = files.withColumn(_FILE_NO, F.lit(None).cast("bigint"))
        max_file_no = 0
        if load_no:
            previous_files = self._earlier_files().select(FILE, header, _FILE_NO)
            max_file_no = previous_files.agg(F.max(_FILE_NO)).first()[0] or 0
            combined = files.union(previous_files.join(files, FILE, "left_semi"))
            files = combined.groupBy(FILE).agg(
                *(F.max(name).alias(name) for name in ("header", _FILE_NO))
            )
        is_new = F.col(_FILE_NO).isNull()
        ranked = with_row_number(checkpoint(files), "place", [~is_new, FILE])
        file_no = F.when(is_new, max_file_no + F.col("place")).otherwise(
            F.col(_FILE_NO)
        )
        return ranked.select(FILE, file_no.alias(_FILE_NO), "header.*").withColumn(
            "load_no", F.lit(load_no)
        )

    def _news(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Parse new or changed lines not yet accepted. Only earlier loads containing these files are read."""
        relevant_paths = []
        if load_paths := self._loads():
            load_nos = (
                self._earlier_files()
                .join(files, FILE, "left_semi")
                .select("load_no")
                .distinct()
            )
            relevant_paths = [load_paths[load_no] for (load_no,) in load_nos.collect()]
        if not relevant_paths:
            return parse_lines(lines, files)
        key = [FILE, LINE]
        existing = self._lines(relevant_paths).select(
            *key, TEXT, "accepted", F.col("reason").alias("verdict")
        )
        existing = checkpoint_to_parquet(
            lookup_join(existing, files.select(FILE), [FILE], "left_semi")
        )
        retries = (
            existing.filter(F.col("verdict") == "bad_header")
            .groupBy(key)
            .agg(F.max(TEXT).alias(TEXT))
        )
        candidates = lines.union(retries.join(lines, key, "left_anti"))
        unaccepted = checkpoint_to_parquet(
            candidates.join(existing.filter("accepted"), key, "left_anti")
        )
        return parse_lines(unaccepted, files).join(
            existing, [*key, TEXT, "verdict"], "left_anti"
        )


def read_loan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read loan CSV files with ``row_id`` in file order. Raise ``ValueError`` if any line is rejected."""
    ingestor = LoanIngestor(spark, new_temp_path(spark, "intake"))
    ingestor.load(read_lines(spark, path))
    if rejected := ingestor.quarantined().first():
        raise ValueError(
            f"Line {rejected[LINE]} of {rejected[FILE]} is rejected as {rejected.reason}; "
            "use ingest_loan_files to set such lines aside"
        )
    return ingestor.accepted().drop(FILE, LINE)
