"""Raw lines of article files: the article of each good line, the reason for each broken one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.messages import accept_repeated_keys, relay_variant

FIELDS = ("id", "url", "title", "text")


def parse_article_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (with a column ``line``) plus ``id``, ``url``, ``title``, ``text`` and ``reason``.

    A line is an article if it is one JSON object whose id is a string and whose other
    fields are strings, null or missing; its ``reason`` is null. Every other line has no
    fields and the first reason that applies: ``empty``, ``malformed`` (not exactly one JSON
    value), ``not_object`` or ``bad_field``. Of repeated keys the last counts.
    """
    accept_repeated_keys(lines.sparkSession)

    def kind(field: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.variant_get("_json", f"$.{field}", "variant")), F.lit("VOID"))

    bad_field = kind("id") != "STRING"
    for field in FIELDS[1:]:
        bad_field |= ~kind(field).isin("STRING", "VOID")
    reason = (
        F.when(F.trim("line", F.lit(" \t\n\r\f\u000b")) == "", "empty")
        .when(F.col("_json").isNull(), "malformed")
        .when(~F.schema_of_variant("_json").startswith("OBJECT"), "not_object")
        .when(bad_field, "bad_field")
    )
    parsed = lines.withColumn("_json", relay_variant(F.col("line"))).withColumn("reason", reason)
    values = [F.when(F.col("reason").isNull(), F.try_variant_get("_json", f"$.{f}", "string")).alias(f) for f in FIELDS]
    return parsed.select(*lines.columns, *values, "reason")
