-- uses: movements
WITH queued AS (
    SELECT *, sum(produced + ordered) OVER (PARTITION BY product_key, produced > 0 ORDER BY day, id) AS last_unit,
           last_unit - produced - ordered AS units_before
    FROM movements
    WHERE produced + ordered > 0
)
SELECT line.id AS line_key, lot.id AS production_id, product_key,
       (least(line.last_unit, lot.last_unit) - greatest(line.units_before, lot.units_before))::BIGINT AS quantity,
       greatest(lot.day - line.day, 0)::INTEGER AS wait_days
FROM (FROM queued WHERE ordered > 0) AS line JOIN (FROM queued WHERE produced > 0) AS lot USING (product_key)
WHERE lot.units_before < line.last_unit AND line.units_before < lot.last_unit
