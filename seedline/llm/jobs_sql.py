"""Simple DuckDB reference implementations of the corpus jobs, used by the tests to verify job output."""

from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

_LOWERCASE_TEXT_EXPR = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORDS_EXPR = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_EXPR} AS words FROM documents
), items AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, {_WORDS_EXPR} AS words, least(len(words), 10) AS width FROM benchmark
), item_windows AS (
    SELECT item, width, unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
), doc_words AS (
    SELECT doc, start, [{", ".join(f"lead(word, {offset}) OVER onward" for offset in range(10))}] AS next_ten
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
    WINDOW onward AS (PARTITION BY doc ORDER BY start)
), doc_windows AS (
    SELECT doc, start, next_ten[1 : width] AS passage FROM doc_words, (SELECT DISTINCT width FROM item_windows)
), hit_words AS (
    SELECT doc, item, unnest(range(start, start + width)) AS word FROM doc_windows JOIN item_windows USING (passage)
), hits AS (
    SELECT doc, count(DISTINCT word) AS words_hit, list_sort(list(DISTINCT item)) AS items FROM hit_words GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(words_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, words_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

FORMATTING_AUDIT_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, sha256(text)) AS transcript,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, sha256(text)) AS loss_text
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256, length(loss_text) AS loss_chars,
       sha256(loss_text) AS loss_sha256,
       length(transcript) + len(regexp_extract_all(transcript, '<\\*\|'))
           + n_turns * length('<|im_start|><|im_end|>') AS formatted_chars
FROM joined
"""

_WHITESPACE_TOKENS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

FILTER_INTERACTIONS_SQL = f"""
WITH docs AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body, {_WHITESPACE_TOKENS_EXPR} AS words FROM documents
), judged AS MATERIALIZED (
    SELECT part,
           list_filter([
               if(len(words) < 50, 'A', NULL),
               if(100 * list_unique(words) < 65 * len(words), 'B', NULL),
               if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
               if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
               if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
           ], lambda letter: letter IS NOT NULL) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM docs
), fates AS (
    SELECT *, filter_order[step] AS letter, list_contains(failed, letter) AS fails,
           list_has_any(failed, string_split(filter_order, '')[1 : step - 1]) AS gone
    FROM judged, unnest({["".join(order) for order in permutations("ABCDE")]}) orders(filter_order),
         unnest([1, 2, 3, 4, 5]) steps(step)
)
SELECT part, filter_order, step,
       count(*) FILTER (NOT fails AND NOT gone) AS kept,
       count(*) FILTER (fails AND NOT gone) AS removed,
       count(*) FILTER (fails AND gone) AS redundant,
       count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
       count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM fates GROUP BY part, filter_order, step, letter
"""
