"""Rating line parsing and validation in DuckDB SQL."""


def parse_number_sql(field: str, data_type: str) -> str:
    """Build SQL that parses a text field as ``data_type``; integer types truncate the fraction."""
    group = 1 if data_type == "DOUBLE" else 2
    text = f"regexp_extract({field}, '^ *((-?[0-9]+)([.][0-9]+)?) *$', {group})"
    value = f"TRY_CAST({text} AS {data_type})"
    return f"if(isfinite({value}), {value}, NULL)" if data_type == "DOUBLE" else value


VALIDATED_RATING_LINES = f"""(
    SELECT line_no, raw_line,
           {parse_number_sql("fields[1]", "BIGINT")} AS user_id, {parse_number_sql("fields[2]", "BIGINT")} AS movie_id,
           {parse_number_sql("fields[3]", "DOUBLE")} AS rating, {parse_number_sql("fields[4]", "INT")} AS rated_at,
           len(fields) <> 4 AS ragged,
           CASE WHEN ragged THEN 'field_count'
                WHEN user_id IS NULL THEN 'user_id'
                WHEN movie_id IS NULL THEN 'movie_id'
                WHEN rating IS NULL THEN 'rating'
                WHEN rating < 0 OR rating > 5 THEN 'rating_range'
                WHEN rated_at IS NULL THEN 'rated_at' END AS reason
    FROM (SELECT *, string_split(raw_line, '::') AS fields FROM rating_lines))"""

VALIDATE_RATING_LINES = f"""
SELECT line_no, raw_line, reason FROM {VALIDATED_RATING_LINES} WHERE reason IS NOT NULL
"""
