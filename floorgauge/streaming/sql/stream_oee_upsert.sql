-- However the logs are cut into batches, the stream ends on the batch result.
SELECT * FROM ({{oee_transform}})
