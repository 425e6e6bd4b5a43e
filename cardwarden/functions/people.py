"""Column expressions for a client's personal details."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_replace


def full_name(
    last: str = "last_name", first: str = "first_name", patronymic: str = "patronymic"
) -> Column:
    """Join the name parts with spaces. Return null if any part is null, so a partial name never looks complete."""
    space = lit(" ")
    return concat(last, space, first, space, patronymic)


def passport_digits(column: str = "passport_num") -> Column:
    """Normalise a passport number to digits only, so different formats match; return null if it has no digits."""
    return nullif(regexp_replace(column, "[^0-9]", ""), lit(""))
