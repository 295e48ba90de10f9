-- uses: typed_events
SELECT event_type, payload_key,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS value_kind,
       count(*) AS event_count, min(consumed_at) AS first_seen_at
FROM (SELECT *, entry.key AS payload_key, json_type(entry.value) AS kind
      FROM (SELECT origin, event_type, consumed_at, unnest(last_entries) AS entry FROM typed_events))
WHERE origin = 'feed' AND event_type IS NOT NULL
GROUP BY ALL
