"""Column expressions composed of Spark built-in functions. Each accepts a Column or a column name."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> Column:
    """Reference a column by its backtick-quoted name, so that dots are treated literally."""
    return col("`{}`".format(name.replace("`", "``")))
