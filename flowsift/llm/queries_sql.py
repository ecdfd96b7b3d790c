"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

LINE_DEDUP_SQL = r"""
WITH split AS (SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER ahead || chr(10) || lead(line, 2) OVER ahead AS passage
    FROM numbered WINDOW ahead AS (PARTITION BY doc_id ORDER BY place)),
later AS (
    SELECT doc_id, place FROM windows WHERE regexp_matches(passage, '[^\x20\x09-\x0D]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
covered AS (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM later),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS text, count(*) AS n_kept
    FROM numbered ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, CASE WHEN split.text IS NOT NULL THEN coalesce(kept.text, '') END AS text,
    coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_removed_lines
FROM split LEFT JOIN kept USING (doc_id)
"""
