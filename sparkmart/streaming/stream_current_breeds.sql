-- Whatever the batches were, the stream ends at the batch model.
SELECT * FROM {{stage_breeds}}
