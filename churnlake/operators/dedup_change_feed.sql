-- One row per change message.
SELECT DISTINCT * FROM subscriber_changes
