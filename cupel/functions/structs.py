"""Expand struct expressions that are expensive to compute."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline


def expand_struct_once(struct: Column) -> Column:
    """Expand a struct's fields into columns, like ``struct.*``, but evaluate it only once per row.

    Spark pushes a filter below a projection by inlining the projected expression, which would decode or parse every
    row a second time. Using a generator blocks that predicate pushdown.
    """
    return inline(array(struct))
