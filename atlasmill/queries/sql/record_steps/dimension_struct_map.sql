-- with: feed, documents, classified, normalized
SELECT snapshot_id, ord, code AS currency_code, name AS currency_name, symbol AS currency_symbol
FROM raw_dimensions WHERE table_name = 'currencies'
