-- The newest sign-off event of each batch.
SELECT batch_id, signoff, sequence_number, approximate_ts
FROM signoff_events
QUALIFY row_number() OVER (
    PARTITION BY batch_id ORDER BY version_created DESC NULLS LAST, approximate_ts DESC, sequence_number DESC) = 1
