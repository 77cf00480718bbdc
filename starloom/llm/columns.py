"""Column helpers that work regardless of the other columns in the input DataFrame."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import quote_identifier, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it to allow special characters."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it for every element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract substrings for spans with a ``start`` and an exclusive ``end`` in code points.

    Slicing a fixed-width encoding avoids scanning the string for each offset. A space is prepended
    to each slice before decoding, so a leading U+FEFF is not mistaken for a byte order mark.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        padded = F.concat(
            F.lit(b"\0\0\0 "), F.substring(utf32, 4 * start + 1, 4 * (end - start))
        )
        return F.substr(F.decode(padded, "UTF-32"), F.lit(2))

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda s: extract_span(utf32, s)),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = unique_column_name("_record", df)
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def with_row_key(df: DataFrame, *names: str) -> tuple[DataFrame, str]:
    """Add a non-null hash key over the given columns; return the DataFrame and key column name."""
    key_col = unique_column_name("_row_key", df)
    cols = [column(name) for name in names]
    return (
        df.withColumn(key_col, F.concat_ws(":", F.xxhash64(*cols), F.hash(*cols))),
        key_col,
    )
