SELECT b.batch_id,
       row_number() OVER (ORDER BY b.created_at DESC, b.batch_id DESC) AS row_no,
       b.supplier,
       b.status,
       b.created_at,
       row_number() OVER (PARTITION BY b.supplier ORDER BY b.created_at DESC, b.batch_id DESC) = 1
           AS is_latest,
       count(s.snapshot_id) AS snapshots,
       count(DISTINCT s.external_id) AS products,
       max(s.created_at) AS committed_at
FROM crawl_batches b
LEFT JOIN stored_snapshots s USING (batch_id)
GROUP BY b.batch_id, b.supplier, b.status, b.created_at
