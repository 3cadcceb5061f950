WITH listed (word, is_builtin) AS (
    SELECT unnest(string_split(
        '的 了 在 是 和 与 也 有 不 对 等 就 为 这 及 及其 还 很 各 各自 之 由 所以 但 但却 只 从 其中 '
        || '可以 到 被 能 并 通过 因而 而 由于 而且 如果 否 则', ' ')), true
    UNION ALL
    SELECT regexp_replace(line_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), false
    FROM word_list_lines WHERE list_name = 'stop_words'
)
SELECT word, bool_or(is_builtin) AS is_builtin FROM listed WHERE word != '' GROUP BY word
