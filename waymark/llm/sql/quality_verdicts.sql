-- Every measure and every quality rule for every document, without any short circuit.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM placed
), repeated AS (
    SELECT doc_id, place FROM passages WHERE len(passage) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS places FROM repeated, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(places, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed
            OR 100 * n_symbols > 10 * n_words
            OR 100 * n_dup_lines > 30 * len(lines)
            OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
            OR 100 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) > 30 * n_words
            OR 100 * len(regexp_extract_all(body, '\p{Lu}{2,}')) > 60 * n_words
            OR 100 * len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]')]) > 90 * len(lines)
            OR 100 * len(regexp_extract_all(body, '(?m)(\.\.\.|…)[ \t]*\r?$')) > 30 * len(lines)
            OR 100 * len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{FFFD}]')) > 5 * n_words
            OR contains(lower(body), 'lorem ipsum')) AS kept
FROM texts LEFT JOIN covered USING (doc_id)
