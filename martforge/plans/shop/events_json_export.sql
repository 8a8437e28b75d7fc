-- The event log as read back from its JSON Lines export: metadata as compact JSON text.
SELECT id, user_id, event_type, event_ts, CAST(json(metadata) AS VARCHAR) AS metadata
FROM shop_events
