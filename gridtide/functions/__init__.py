"""Column expressions built from native Spark functions, so they run inside the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression for ``withColumn`` so it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, which would rerun a parser for
    every reference to it. Spark cannot push the filter below a generator.
    """
    return F.explode_outer(F.array(expr))
