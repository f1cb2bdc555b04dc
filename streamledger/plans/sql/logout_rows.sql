-- Valid logouts flattened.
WITH {decoded}
SELECT "partition", "offset", time, session_id FROM valid_records WHERE topic = 'LogOut'
