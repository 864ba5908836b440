"""DuckDB SQL for parsing, validating and ingesting raw input lines."""

PARSED_LINES = r"""(
    SELECT *, regexp_full_match(line_text, '[ \t]*') AS is_blank,
        [
            if(
                regexp_full_match(field, '[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*|NaN|Inf|-Inf'),
                try_cast(field AS DOUBLE),
                NULL
            )
            FOR field IN string_split(line_text, ',')
        ] AS fields
    FROM raw_lines
)"""

INGEST_WITH_QUARANTINE = f"""
SELECT file_name,
    CASE WHEN is_blank THEN 'blank'
         WHEN len(fields) != 19 THEN 'field_count'
         WHEN (fields[1] IN (0, 1)) IS NOT TRUE THEN 'bad_label'
         WHEN len([field FOR field IN fields IF isfinite(field)]) != 19 THEN 'bad_feature'
         ELSE 'ok' END AS verdict,
    count(*) AS line_count
FROM {PARSED_LINES}
GROUP BY ALL
"""

STORE_BY_LABEL = "SELECT * FROM collisions"
