WITH checked AS (
    SELECT *, CASE WHEN key_field IS NULL THEN 'unknown_source'
                   WHEN body IS NULL THEN 'bad_json'
                   WHEN coalesce(record_key, '') = '' OR customer_id IS NULL THEN 'bad_key'
                   WHEN event_time IS NULL THEN 'bad_time' END AS defect
    FROM $deliveries
)
SELECT landing_id, source_table,
       if(row_number() OVER (PARTITION BY source_table, record_key ORDER BY received_at DESC, landing_id DESC) = 1,
          'accepted', 'superseded') AS outcome,
       record_key, customer_id, event_time
FROM checked WHERE defect IS NULL
UNION ALL
SELECT landing_id, source_table, defect, NULL, NULL, NULL FROM checked WHERE defect IS NOT NULL
