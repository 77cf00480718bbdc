"""String matching and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def match_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a name or address for comparison."""
    return F.lower(F.trim(text))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def piece(text: str, sep: str, position: int) -> str:
    """Build SQL equivalent to ``split_part``. Extracting only one part is about twice as fast."""
    padded = f"{text} || '{sep * (position - 1)}'"
    return (
        f"substring_index(substring_index({padded}, '{sep}', {position}), '{sep}', -1)"
    )


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each alphanumeric token, e.g. ``usb-c 4K HUB`` becomes ``Usb-C 4k Hub``."""
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"), 0)

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A[\p{L}\p{Nd}]"), word).otherwise(token)

    return F.array_join(F.transform(tokens, capitalize), "")
