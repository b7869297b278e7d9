"""SQL temporary functions for logs and page addresses, so SQL users can nest them like built-ins.

They are SQL-bodied functions: Spark inlines their expressions into the
plan, so they run inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# name -> (parameter list, return type, body)
LOG_FUNCTIONS = {
    "lower_or_null": ("s STRING", "STRING", "CASE WHEN length(s) > 0 THEN lower(s) END"),
    "strip_quotes": ("s STRING", "STRING", "CASE WHEN s RLIKE '\\\\S' THEN translate(s, '\"', '') END"),
    "log_time_text": (
        "s STRING",
        "STRING",
        "CASE WHEN substring(s, 1, 20) RLIKE '^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$' "
        "THEN date_format(try_make_timestamp_ntz(try_cast(substring(s, 8, 4) AS INT), "
        "array_position(array('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'), "
        "lower(substring(s, 4, 3))), try_cast(substring(s, 1, 2) AS INT), try_cast(substring(s, 13, 2) AS INT), "
        "try_cast(substring(s, 16, 2) AS INT), try_cast(substring(s, 19, 2) AS DECIMAL(16, 6))), "
        "'yyyy-MM-dd HH:mm:ss') END",
    ),
}


def register_log_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the log-cleaning SQL functions in the session; returns their names."""
    for name, (params, ret, body) in LOG_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {ret} RETURN {body}")
    return list(LOG_FUNCTIONS)


# The parameters of a page address: everything between its first '?' and the next '#', divided at '&'.
_PIECES = r"filter(split(regexp_extract(url, '^[^?]*\\?([^#]*)', 1), '&'), p -> p <> '')"

URL_PARAMETERS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION url_parameters(url STRING)
RETURNS ARRAY<STRUCT<name: STRING, value: STRING, first: BOOLEAN>>
COMMENT 'Parameters of a page address, undecoded; first marks the first of a name. Select it in a subquery, then inline() gives one row each.'
RETURN transform({_PIECES}, (p, i) -> named_struct(
  'name', split_part(p, '=', 1),
  'value', if(contains(p, '='), substr(p, instr(p, '=') + 1), ''),
  'first', array_position(transform({_PIECES}, q -> split_part(q, '=', 1)), split_part(p, '=', 1)) = i + 1))
"""


def register_url_parameters(spark: SparkSession) -> None:
    """Create (or replace) the SQL function ``url_parameters`` in the session."""
    spark.sql(URL_PARAMETERS)
