WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS found,
        [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
placed AS (
    SELECT row_no, unnest(found) AS word, generate_subscripts(found, 1) AS place FROM texts
),
triples AS (
    SELECT row_no, place,
        word || ' ' || lead(word) OVER ahead || ' ' || lead(word, 2) OVER ahead AS triple
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place)
),
repeated AS (
    SELECT row_no, place FROM triples QUALIFY count(triple) OVER (PARTITION BY row_no, triple) > 1
),
covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(found) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
