"""Reference SQL for the app-event jobs."""

EVENTS_JSON_FLATTEN = """
WITH e AS (SELECT event_id, coalesce(json_valid(payload), false) AS valid,
             CASE WHEN json_valid(payload) THEN payload::JSON END AS p FROM event_payloads)
SELECT event_id, valid, p->>'$.event.type' AS event_type, p->>'$.device.os' AS os,
  (p->>'$.device.screen.width')::INT AS screen_width, p->>'$.items[0].sku' AS first_sku,
  (p->>'$.items[0].price')::DOUBLE AS first_price,
  CASE WHEN json_type(p, '$.items') = 'ARRAY' THEN json_array_length(p, '$.items')::INT END AS item_count,
  json_extract_string(p->'$.labels', '$."' || json_keys(p, '$.labels')[1] || '"') AS first_label
FROM e
"""
