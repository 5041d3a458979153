, parts AS (
    SELECT vendor_id, payment_discrepancy AS gap, 'fare_amount' AS component, fare_amount AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'extra_charges' AS component, extra_charges AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'tax_amount' AS component, tax_amount AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'tip_amount' AS component, tip_amount AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'tolls_amount' AS component, tolls_amount AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'improvement_surcharge' AS component, improvement_surcharge AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'congestion_surcharge' AS component, congestion_surcharge AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'airport_fee' AS component, airport_fee AS part FROM reconciled
    UNION ALL SELECT vendor_id, payment_discrepancy AS gap, 'cbd_congestion_fee' AS component, cbd_congestion_fee AS part FROM reconciled)
SELECT p.vendor_id, coalesce(any_value(v.description), 'No match') AS vendor_name, p.component,
       count(*) FILTER (gap <> 0) AS discrepant_records,
       count(*) FILTER (gap <> 0 AND gap = part) AS counted_twice,
       count(*) FILTER (gap <> 0 AND gap = -part) AS left_out
FROM parts p LEFT JOIN vendor_labels v ON p.vendor_id = v.id
GROUP BY p.vendor_id, p.component
