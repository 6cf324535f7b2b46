"""Constants and conventions shared by all company reports."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from tallyhouse.functions.columns import ColumnOrName, column

# Defaults for "today" and for the load timestamp. Jobs take both as arguments.
REPORT_DATE = date(2025, 1, 15)
LOAD_TIME = datetime(2025, 1, 15)

# The fiscal year starts on October 1.
FISCAL_START = 10

# The order type that marks a line as unusable, and the historical posting dates superseded by the feed.
EXCLUDED_LINE_VALUES = {"order_type": ["DO NOT USE"]}
SUPERSEDED_HISTORY = {"date_key": [20240201, 20240301, 20240401, 20240501]}

MONEY = DecimalType(28, 2)


def select_report_columns(
    df: DataFrame, *column_names: str, **aliases: ColumnOrName
) -> DataFrame:
    """Select and alias report columns. Decimals that repeated sums have widened beyond `MONEY` are cast back to it."""
    selected_df = df.select(
        *column_names, *[column(source).alias(name) for name, source in aliases.items()]
    )
    widened_cols = [
        field.name
        for field in selected_df.schema
        if isinstance(field.dataType, DecimalType)
        and field.dataType.precision > MONEY.precision
    ]
    return selected_df.withColumns(
        {name: column(name).cast(MONEY) for name in widened_cols}
    )
