"""Message bodies: decoding, parsing with a declared schema, usability.

A body is parsed once with ``from_json`` and the schema the jobs need.  In
permissive mode a field of the wrong JSON type becomes null while its
siblings survive, and non-numeric numbers such as ``NaN`` are accepted.  A
body that is not JSON at all parses to a struct of nulls, so usability is
judged on the root object (``network`` or ``location``) being present.
Only for the rare unusable body do we ask *why*: empty, not one JSON value,
or valid JSON without the root object.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType


def body_text(body: Column) -> Column:
    """Decode a binary message body as UTF-8 text."""
    return body.cast("string")


def parsed_once(df: DataFrame, keep: list[str], text: Column, schema: StructType,
                parsed: str, text_name: str | None = None) -> DataFrame:
    """``keep`` columns plus the body parsed into ``parsed`` (and the text as ``text_name``).

    The parse is produced by a generator (``inline`` of a one-element
    array) rather than a projection.  Catalyst pushes filters through
    projections by copying the aliased expression, which would parse every
    body once for the filter and again for the columns; it cannot push a
    filter on generator output below the generator, so each body is
    parsed exactly once.

    ``from_json`` stops reading after the first value.  So the text is parsed
    as the only element of a list with a field behind it: that field is reached
    only if the whole text is one JSON value, and otherwise ``parsed`` is null.
    """
    wrapped = StructType([StructField("body", ArrayType(schema)), StructField("end", IntegerType())])
    fields = [F.from_json(F.concat(F.lit('{"body":['), text, F.lit('],"end":1}')), wrapped).alias("_whole")]
    if text_name:
        fields.append(text.alias(text_name))
    read = df.select(*keep, F.inline(F.array(F.struct(*fields))))
    one_value = F.col("_whole.end").isNotNull() & (F.size("_whole.body") == 1)
    return read.select(*keep, F.when(one_value, F.col("_whole.body")[0]).alias(parsed), *([text_name] if text_name else []))


def json_text(value: Column) -> Column:
    """The text of a JSON string held as VARIANT; null for a value of any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def reject_reason(text: Column, usable: Column, missing_root: str) -> Column:
    """Why an unusable body cannot be used; null for usable bodies.

    ``try_parse_json`` is strict JSON, so ``NaN`` tokens are neutralised
    first: replacing them by ``0`` keeps strings strings and turns the
    non-numeric number into a valid one, leaving validity unchanged.
    The text is parsed inside another document, so that anything after its value counts too.
    """
    return (F.when(usable, F.lit(None).cast("string"))
            .when(F.length(text) == 0, F.lit("empty"))
            .when(_try_parse_json(text).isNull(), F.lit("not_json"))
            .otherwise(F.lit(missing_root)))


def _try_parse_json(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit('{"body":['), F.regexp_replace(text, "NaN", "0"), F.lit('],"end":1}')))
