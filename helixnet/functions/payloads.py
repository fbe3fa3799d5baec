"""Notification payloads: a bare count, or an object with a task id and a progress."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _integer(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", F.variant_get(v, "$", "bigint"))


def _whole_value(text: Column) -> Column:
    """``text`` if all of it is one JSON value, else NULL.

    The parser ignores what follows a value. No text can follow one and still close both an
    array and an object around it.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(listed & member, text)


def decode_payload(payload_json: Column) -> Column:
    """A struct (count, task_id, progress) decoded from JSON text; members of the wrong type are NULL."""
    v = F.try_parse_json(_whole_value(payload_json))
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    task = F.try_variant_get(v, "$.task_id", "variant")
    progress = F.try_variant_get(v, "$.progress", "variant")
    return F.struct(
        _integer(v).alias("count"),
        F.when(is_object & (F.schema_of_variant(task) == "STRING"), F.variant_get(task, "$", "string")).alias("task_id"),
        F.when(is_object, _integer(progress)).alias("progress"),
    )


def count_payload(n: Column) -> Column:
    """A count encoded as a bare JSON integer."""
    return n.cast("bigint").cast("string")


def task_payload(task_id: Column, progress: Column) -> Column:
    return F.to_json(F.struct(task_id.alias("task_id"), progress.alias("progress")))


def json_member(fields_json: Column, name: str) -> tuple[Column, Column]:
    """(present, text value) of member ``name`` of a JSON object; present is true even for an explicit null."""
    v = F.try_variant_get(F.try_parse_json(fields_json), f"$.{name}", "variant")
    return v.isNotNull(), F.when(~F.is_variant_null(v), F.variant_get(v, "$", "string"))


def json_long(fields_json: Column, name: str) -> Column:
    return F.try_variant_get(F.try_parse_json(fields_json), f"$.{name}", "bigint")
