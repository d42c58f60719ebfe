-- with: feed, documents, classified, normalized, typed, stored
SELECT *, NULL AS added_in FROM stored_dimensions
UNION ALL
SELECT table_name, code, name, symbol, snapshot_id
FROM typed_dimensions ANTI JOIN stored_dimensions USING (table_name, code)
WHERE misfits = []
QUALIFY row_number()
    OVER (PARTITION BY table_name, code ORDER BY snapshot_id, ord, length(uncut_code)) = 1
