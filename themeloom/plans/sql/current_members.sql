-- uses: membership_latest
SELECT concept, symbol, similarity, count(*) OVER (PARTITION BY concept) AS size
FROM membership_latest
WHERE is_member
