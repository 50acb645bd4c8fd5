WITH a AS (SELECT batch_id, count(*) AS n FROM address_updates GROUP BY batch_id)
SELECT coalesce(b.batch_id, a.batch_id) AS batch_id, b.declared_rows, coalesce(a.n, 0) AS actual_rows,
       CASE WHEN b.batch_id IS NULL THEN 'missing_manifest'
            WHEN b.declared_rows IS NULL THEN 'no_declared'
            WHEN b.declared_rows <> coalesce(a.n, 0) THEN 'count_mismatch' ELSE 'ok' END AS issue
FROM update_batches b FULL OUTER JOIN a ON a.batch_id = b.batch_id
