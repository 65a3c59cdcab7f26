-- Each batch's sign-off state once the whole log has arrived.
SELECT batch_id, signoff, sequence_number,
       (SELECT min(approximate_ts) FROM signoff_events e WHERE e.batch_id = b.batch_id AND status = 'accepted-ffw')
           AS first_signed_at
FROM batch_signoff_status b
