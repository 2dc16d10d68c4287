"""Console sink. Rows are fetched to the driver one partition at a time, so results of any size can be printed in full."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def print_lines(lines: DataFrame) -> None:
    """Print every row of a DataFrame with a single string column."""
    for (line,) in lines.toLocalIterator():
        print(line)


def format_row(df: DataFrame) -> Column:
    """Format each row as a pipe-delimited string."""
    values = [
        F.coalesce(df[index].cast("string"), F.lit("NULL"))
        for index in range(len(df.columns))
    ]
    return F.concat_ws("|", F.lit(""), *values, F.lit(""))


def print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print the column names and all rows, or at most ``limit`` rows if given."""
    print("|".join(["", *df.columns, ""]))
    lines = df.select(format_row(df))
    print_lines(lines if limit is None else lines.limit(limit))


def format_labelled_line(label: Column, text: Column) -> Column:
    """Format a line as ``label> text`` to distinguish lines from different outputs."""
    return F.concat(label, F.lit("> "), text)
