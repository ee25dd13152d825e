SELECT DISTINCT ON (user_id) *
FROM events
ORDER BY ts DESC NULLS LAST, event_id DESC, event_type DESC NULLS LAST, value DESC NULLS LAST, props DESC NULLS LAST
