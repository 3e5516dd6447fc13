WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
), kept AS (
    SELECT lang, term,
           1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS usual
    FROM occurrences
    GROUP BY lang, term
    HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), shares AS (
    SELECT lang, source, term, usual, coalesce(counted.times, 0) AS n,
           1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources
    JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS times FROM occurrences GROUP BY ALL) AS counted
        USING (lang, source, term)
), sums AS (
    SELECT lang, ours.source, theirs.source AS item,
           sum((ours.p - theirs.p) * (ours.p - theirs.p) // (ours.p + theirs.p)) AS value
    FROM shares AS ours JOIN shares AS theirs USING (lang, term)
    GROUP BY ALL
), pairs AS (
    SELECT lang, ours.source, theirs.source AS item
    FROM sources AS ours JOIN sources AS theirs USING (lang)
    WHERE ours.source <> theirs.source
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM pairs LEFT JOIN sums USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - usual) * (p - usual) // (p + usual) FROM shares WHERE n > 0 AND p > usual
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
