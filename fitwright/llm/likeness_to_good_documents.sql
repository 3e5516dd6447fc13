WITH words AS (
    SELECT doc_id, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS is_good,
           unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) AS word
    FROM documents
), losses AS (
    SELECT word,
           -log2((count_if(is_good) + 1) / sum(count_if(is_good) + 1) OVER ()) AS good_loss,
           -log2((count(*) + 1) / sum(count(*) + 1) OVER ()) AS all_loss
    FROM words
    GROUP BY word
)
SELECT doc_id, count(word) AS n_words, avg(good_loss) AS good_entropy, avg(all_loss) AS all_entropy,
       good_entropy - all_entropy AS difference
FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN losses USING (word)
GROUP BY doc_id
