"""Boolean flags that networks spell as ``true``/``false`` or ``1``/``0``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(value: Column) -> Column:
    """``true``/``1`` give true, ``false``/``0`` give false, anything else null, quoted spellings too.

    ``value`` is the JSON value as VARIANT.
    """
    number = F.try_variant_get(value, "$", "long")
    kind = F.schema_of_variant(value)
    return (F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean"))
            .when((kind == "BIGINT") & number.isin(0, 1), number == 1))
