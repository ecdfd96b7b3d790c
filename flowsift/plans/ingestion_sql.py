"""DuckDB SQL equivalents of the :mod:`ingestion` jobs."""

from flowsift.plans.shared_sql import render_per_column
from flowsift.schema import ADDRESS_COLUMNS, NUMERIC_EXPORT_COLUMNS, SITE, TARGET

_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_SPLIT_LINES = """
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM flow_csv_lines),
    headers AS (
        SELECT file_id, line_text AS header, list_transform(fields, lambda f: trim(f, ' ')) AS names
        FROM split WHERE line_no = 1),
    data_lines AS (
        SELECT file_id, line_no, fields, names, coalesce(len(fields) = len(names), false) AS ok
        FROM split LEFT JOIN headers USING (file_id)
        WHERE line_text != '' AND line_text IS DISTINCT FROM header)"""
_FIELD = "if(ok, fields[list_position(lowered, '{c}')], NULL)"
_AS_TEXT = f"nullif({_FIELD}, '') AS {{c}}"
_AS_NUMBER = f"if(regexp_full_match({_FIELD}, ' *{_NUMBER_PATTERN} *'), try_cast({_FIELD} AS DOUBLE), NULL) AS {{c}}"

PARSED_LINES = f"""
    WITH {_SPLIT_LINES},
    typed AS (
        SELECT file_id, line_no, if(ok, 'ok', 'rejected') AS status,
               {render_per_column(_AS_TEXT, ADDRESS_COLUMNS)}, {render_per_column(_AS_NUMBER, NUMERIC_EXPORT_COLUMNS)}, {render_per_column(_AS_TEXT, (TARGET, SITE))}
        FROM (SELECT *, list_transform(names, lambda name: lower(name)) AS lowered FROM data_lines))
    SELECT * REPLACE ({render_per_column('{x} AS {c}', NUMERIC_EXPORT_COLUMNS)}) FROM typed"""

FILE_COLUMNS = f"""
    WITH {_SPLIT_LINES},
    named AS (SELECT file_id, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM headers),
    cells AS (
        SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS field
        FROM data_lines WHERE ok),
    described AS (
        SELECT file_id, column_no, column_name, count(field) AS n_rows,
               count(DISTINCT nullif(field, '')) AS n_values,
               CASE WHEN count(word) = 0 THEN 'empty'
                    WHEN bool_and(regexp_full_match(word, '[+-]?[0-9]+')) THEN 'integer'
                    WHEN bool_and(regexp_full_match(lower(word), '{_NUMBER_PATTERN}|[+-]?(nan|inf|infinity)')) THEN 'float'
                    ELSE 'text' END AS inferred_type
        FROM named LEFT JOIN (SELECT *, nullif(trim(field, ' '), '') AS word FROM cells) USING (file_id, column_no)
        GROUP BY ALL),
    targets AS (
        SELECT file_id, coalesce(
            arg_min(column_no,
                    list_position(['Attack', 'Label', 'attack', 'label', 'target', 'class', 'Class'], column_name)),
            min(column_no) FILTER (inferred_type = 'text' AND n_values BETWEEN 2 AND 50), 0) AS target_no
        FROM described GROUP BY ALL)
    SELECT file_id, column_no::INT AS column_no, column_name, inferred_type, n_rows,
           column_no = target_no AS is_target, if(is_target, n_values, NULL) AS target_classes
    FROM described JOIN targets USING (file_id)"""

TABLE_STRUCTURE = """
    SELECT (SELECT count(*) FROM flows) AS n_rows, count(*)::INT AS n_columns, list(column_name) AS column_names,
           list(replace(lower(column_type), 'varchar', 'string')) AS column_types, 'attack' AS target_column,
           (SELECT count(DISTINCT attack) FROM flows) AS target_classes
    FROM (DESCRIBE flows)"""

_MIN_MAX_TEMPLATE = """
    SELECT '{c}' AS column_name, lower(typeof(min({c}))) AS current_type, min({x}) AS min_value, max({x}) AS max_value
    FROM flows"""
DOWNCAST_TYPES = f"""
    SELECT *, CASE WHEN current_type = 'double'
                   THEN if(greatest(-min_value, max_value) > 3.4028235e38, 'double', 'float')
                   WHEN min_value < -2147483648 OR max_value > 2147483647 THEN 'bigint'
                   WHEN min_value < -32768 OR max_value > 32767 THEN 'int'
                   WHEN min_value < -128 OR max_value > 127 THEN 'smallint'
                   ELSE 'tinyint' END AS narrow_type
    FROM ({render_per_column(_MIN_MAX_TEMPLATE, NUMERIC_EXPORT_COLUMNS, ' UNION ALL ')})"""
