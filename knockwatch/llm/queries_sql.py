"""DuckDB reference queries for the parts of the corpus reports that can be expressed in SQL."""

EXACT_COPY_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS normalised
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id,
    count(*) OVER (PARTITION BY normalised) AS group_size,
    row_number() OVER by_merit = 1 AS kept, sha256(normalised) AS text_sha256
FROM texts WINDOW by_merit AS (PARTITION BY normalised ORDER BY n_chars DESC, doc_id NULLS LAST)"""

BASE_QUALITY_MEASURES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY row_no ORDER BY place)),
repeated AS (
    SELECT row_no, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, place + unnest([0, 1, 2]) AS place FROM repeated) GROUP BY row_no)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)"""

CONVERSATION_DIGESTS = """
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
    FROM conversations),
joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS listing,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS masked
    FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(listing) AS turns_sha256, length(masked) AS loss_chars,
    sha256(masked) AS loss_sha256
FROM joined"""
