"""Let-binding to reuse an expensive subexpression within a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions across conditional branches, so a regular
    expression or JSON parse would otherwise be re-evaluated for every reference.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
