-- For each key, a map of sheet to blocker.
SELECT lookup_key, map_from_entries(list((sheet, blocker))) AS notes FROM tracker_blocker_texts GROUP BY lookup_key
