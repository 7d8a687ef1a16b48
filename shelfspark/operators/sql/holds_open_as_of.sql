-- The holds that were waiting at the start of the run date.
-- uses: org_scope
SELECT id AS hold_id, hold_type, target, current_copy, pickup_lib
FROM hold_requests JOIN org_scope ON org_id = pickup_lib
WHERE request_time < '2024-06-15' AND coalesce(least(cancel_time, capture_time, fulfillment_time) > '2024-06-15', true)
