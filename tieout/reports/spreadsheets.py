"""Export report sheets as CSV files for review in a spreadsheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tieout.functions.columns import named
from tieout.functions.values import format_as_string
from tieout.reports.manifest import Report, Sheet
from tieout.reports.sheets import CHANGED_COLUMNS, SUMMARY
from tieout.session import parallel_map
from tieout.storage.files import AnyPath, Location

# Worksheet row limit, excluding the header row.
ROWS_PER_FILE = 1_048_575

# Spreadsheets evaluate strings with any of the first six prefixes as formulas. Prepending an
# apostrophe prevents formula injection. Leading apostrophes are doubled to keep this reversible.
_FORMULA_PREFIXES = ("=", "+", "-", "@", "\t", "\r", "'")

# RFC 4180. Disable the Spark writer's default trimming, since whitespace can explain a mismatch.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(report: Report, output_dir: AnyPath) -> dict[str, str]:
    """Write each sheet as CSV to a new directory, sorted by key, and return paths by sheet name.

    Nulls are written as empty fields and empty strings as ``""``. Each file stays within the
    worksheet row limit.
    """
    spark = report.folder.spark

    def export_sheet(sheet: Sheet) -> tuple[str, str]:
        df = report.read(sheet.name)
        if sheet.name not in (SUMMARY, CHANGED_COLUMNS):
            df = df.orderBy(*map(named, report.key))
        escaped_df = df.select(
            [_escape_cell(field).alias(field.name) for field in df.schema]
        )
        path = str(Location(spark, output_dir) / sheet.name)
        escaped_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
            path, **_CSV_OPTIONS
        )
        return sheet.name, path

    return dict(parallel_map(spark, export_sheet, report.sheets))


def _escape_cell(field: StructField) -> Column:
    text = format_as_string(named(field.name), field.dataType)
    if not isinstance(field.dataType, StringType):
        return text
    needs_escape = text.substr(1, 1).isin(*_FORMULA_PREFIXES)
    return F.when(needs_escape, F.concat(F.lit("'"), text)).otherwise(text)
