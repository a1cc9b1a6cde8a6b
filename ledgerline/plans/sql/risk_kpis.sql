SELECT (SELECT count(*) FROM dup_pairs) AS duplicate_pair_count,
       (SELECT CAST(sum(amount_usd) AS DECIMAL(25,2)) FROM dup_pairs) AS duplicate_exposure,
       (SELECT count(*) FROM po_match WHERE is_exception AND po_amount <> 0) AS match_exceptions
