WITH split AS (
    SELECT
        doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
phrases AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start, unnest(list_transform(
        range(1, len(words) - 1), lambda i: array_to_string(words[i:i + 2], ' '))) AS phrase
    FROM split
),
repeated AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest([start, start + 1, start + 2]) AS word
        FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    )
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        n_symbols,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(list_filter(words, lambda word:
            regexp_matches(word, '\p{Lu}.*\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}'))) AS shouted,
        len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) AS letterless
    FROM split LEFT JOIN repeated USING (doc_id)
),
judged AS (
    SELECT *, [
        n_words < 50,
        100 * n_repeat_words > 50 * n_words,
        n_words > 100000,
        word_chars < 3 * n_words,
        word_chars > 12 * n_words,
        10 * n_symbols > n_words,
        100 * n_dup_lines > 30 * n_lines,
        2 * shouted > n_words,
        100 * letterless > 20 * n_words
    ] AS fails
    FROM measured
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    fails[1] OR fails[2] AS base_failed,
    NOT list_bool_or(list_select(fails, [1, 2, 6, 7, 8]))
        AND list_sum(list_select(fails, [3, 4, 5, 9])::INT[]) <= 1 AS kept,
    'v2' AS policy_version,
    list_sum(list_transform(fails, lambda failed, i: failed::BIGINT << (i - 1)))::BIGINT AS failed_bits,
    coalesce(array_to_string(list_where([
        'too_short', 'repeated_phrases', 'too_long', 'short_words', 'long_words', 'symbols',
        'repeated_lines', 'shouting', 'few_letters'], fails), ','), '') AS failed_rules
FROM judged
