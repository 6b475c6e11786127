WITH scored AS (
    SELECT *, if(contains(lower(name), term), 10, 0) + if(contains(lower(description), term), 5, 0)
        + if(len([tag FOR tag IN tags IF contains(lower(tag), term)]) > 0, 8, 0) AS relevance
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5]) AS request_no,
            unnest(['customer', 'pii', 'liquidity', 'risk', 'ledger']) AS term
        FROM datasets
    )
)
SELECT request_no, name AS dataset, relevance,
    row_number() OVER (PARTITION BY request_no ORDER BY relevance DESC, name) AS result_rank
FROM scored
WHERE CASE request_no
    WHEN 3 THEN list_has_any(tags, ['Regulatory', 'Financial'])
    WHEN 4 THEN list_has_all(tags, ['Sensitive', 'Regulatory'])
    WHEN 5 THEN relevance > 0 AND lower(domain) = 'finance'
    ELSE relevance > 0
END
