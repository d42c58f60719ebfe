-- with: stored
SELECT *, count(*) AS row_count FROM orphans GROUP BY ALL
