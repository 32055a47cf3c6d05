"""Readers for deliveries that land as text files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.calendar import parse_date_prefix
from tickloom.functions.clauses import with_columns
from tickloom.schemas import PRICE_BARS

# Bar file formats: RFC 4180 CSV with a header, or JSON Lines. Timestamps are ISO 8601.
BAR_FILE_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timeZone": "UTC",
    },
    "json": {"timeZone": "UTC"},
}

# Use a null marker that never occurs in the data to distinguish "" from an empty field.
_NULL_MARKER = uuid.uuid4().hex

SERIES_FOLDER_PREFIX = "series-"


def read_bar_files(
    spark: SparkSession, folder: str, file_format: str, splittable: bool = False
) -> DataFrame:
    """Read all records from a folder of ``csv`` or ``json`` files using the raw bar schema.

    Adds file_format, file and ``reason``. The reason is null for a valid record, ``broken_record``
    for a malformed one (unparsable text is kept in ``record``) and ``no_date`` for one without a
    valid date.

    Quoted CSV fields may span lines, so each file is read by a single task. If there are no
    multiline fields, set ``splittable`` to read a large file with multiple tasks.
    """
    csv_options = {"multiLine": not splittable, "nullValue": _NULL_MARKER}
    options = BAR_FILE_OPTIONS[file_format] | (
        csv_options if file_format == "csv" else {}
    )
    records = (
        spark.read.format(file_format)
        .schema(f"{PRICE_BARS.ddl}, record string")
        .options(mode="PERMISSIVE", columnNameOfCorruptRecord="record", **options)
        .load(folder)
    )
    return with_columns(
        records,
        file_format=f"'{file_format}'",
        file="_metadata.file_path",
        reason=f"""CASE
            WHEN record IS NOT NULL OR bar_id IS NULL OR symbol IS NULL OR fetched_at IS NULL
                THEN 'broken_record'
            WHEN {parse_date_prefix("bar_time")} IS NULL THEN 'no_date' END""",
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``folder/series-ID/NAME`` file as one row of series_id, file, modified and payload.

    The id in the folder name is percent-encoded, so it can be any string.
    """
    documents = (
        spark.read.schema("payload string")
        .options(wholetext="true", recursiveFileLookup="true")
        .format("text")
        .load(folder)
    )
    path_pattern = f"/{SERIES_FOLDER_PREFIX}([^/]*)/[^/]+$"
    files = documents.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified",
        "payload",
    )
    # The file path is a URI, so the percent signs in the id are encoded a second time.
    encoded_id = f"replace(replace(regexp_extract(file, '{path_pattern}', 1), '%25', '%'), '+', '%2B')"
    return files.filter(f"file RLIKE '{path_pattern}'").selectExpr(
        f"url_decode({encoded_id}) AS series_id", "*"
    )
